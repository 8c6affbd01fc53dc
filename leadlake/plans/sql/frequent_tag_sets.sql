WITH RECURSIVE tags AS ($build_contact_tags),
carried (contact_id, items) AS (
    SELECT contact_id, [tag_slug] FROM tags
    UNION ALL
    SELECT contact_id, list_append(items, tag_slug)
    FROM carried
    JOIN tags USING (contact_id)
    WHERE tag_slug > items[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY items, tag_slug)
        >= (SELECT count(DISTINCT contact_id) FROM tags)
)
SELECT
    array_to_string(items, '|') AS tag_set,
    len(items)::INTEGER AS set_size,
    count(*) AS contacts,
    count(*) FILTER (contact_id IN ($engaged_contacts)) AS engaged_contacts
FROM carried
WHERE len(items) > 1
GROUP BY items
