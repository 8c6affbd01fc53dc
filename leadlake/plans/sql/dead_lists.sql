SELECT tag_slug, contacts, contacts >= 1000 AS is_dead_list
FROM ($tag_engagement)
WHERE engaged_contacts = 0
