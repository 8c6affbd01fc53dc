SELECT
    row_number() OVER (ORDER BY engaged_pct DESC, tag_slug)::INTEGER AS tag_rank,
    tag_slug,
    contacts,
    engaged_contacts,
    round(10000 * engaged_contacts / contacts) / 100 AS eng_pct
FROM ($tag_engagement)
WHERE contacts >= 500
QUALIFY tag_rank <= 10
