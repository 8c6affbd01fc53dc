WITH rates AS (
    SELECT tag_slug, count(*) AS contacts, count(replier) AS engaged, 100 * engaged / contacts AS engaged_pct
    FROM ($build_contact_tags)
    LEFT JOIN ($loosely_engaged_contacts) ON replier = contact_id
    GROUP BY tag_slug
    HAVING contacts >= 200
)
SELECT 'top' AS side, row_number() OVER (ORDER BY engaged_pct DESC, tag_slug)::INTEGER AS tag_rank, *
FROM rates
QUALIFY tag_rank <= 30
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY engaged_pct, tag_slug)::INTEGER AS place, *
FROM rates
QUALIFY place <= 30
