WITH RECURSIVE handles AS (
    SELECT contact_id, 'phone ' || phone AS handle FROM crm_contacts WHERE length(phone) >= 10
    UNION ALL
    SELECT contact_id, 'email ' || email FROM crm_contacts WHERE contains(email, '@')
),
spokes AS (SELECT contact_id, min(contact_id) OVER (PARTITION BY handle) AS hub FROM handles),
links (here, there) AS (SELECT contact_id, hub FROM spokes UNION SELECT hub, contact_id FROM spokes),
reached (contact_id, origin) AS (
    SELECT DISTINCT hub, hub FROM spokes
    UNION
    SELECT there, origin FROM reached JOIN links ON here = contact_id WHERE origin < there
)
SELECT contact_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY contact_id
QUALIFY group_size > 1
