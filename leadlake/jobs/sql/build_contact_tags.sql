SELECT DISTINCT contact_id, trim(lower(piece), ' ') AS tag_slug
FROM (SELECT contact_id, unnest(string_split(tag_list, '|')) AS piece FROM crm_contacts)
WHERE tag_slug <> ''
