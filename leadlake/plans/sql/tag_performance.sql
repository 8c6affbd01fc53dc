SELECT
    tag_slug,
    row_number() OVER (ORDER BY engaged_pct DESC, tag_slug)::INTEGER AS tag_rank,
    contacts,
    engaged_contacts,
    eng_pct,
    won_opps,
    won_value,
    eng_pct = 0 AS is_dead,
    count(*) OVER () AS tags_shown,
    count(*) FILTER (eng_pct = 0) OVER () AS dead_tags,
    median(eng_pct) OVER () AS median_eng_pct
FROM (SELECT *, round(10000 * engaged_contacts / contacts) / 100 AS eng_pct FROM ($tag_engagement))
WHERE contacts >= 50
