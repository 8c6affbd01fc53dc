SELECT tag_slug, row_number() OVER (ORDER BY eng_pct DESC, tag_slug)::INTEGER AS tag_rank,
       contacts AS leads, engaged_contacts AS engaged, eng_pct
FROM (SELECT *, round(10000 * engaged_contacts / contacts) / 100 AS eng_pct FROM ($tag_engagement))
WHERE regexp_full_match(tag_slug, 'list [a-o]')
