SELECT
    date_added_utc::DATE AS lead_date,
    count(*) AS new_leads_60d,
    count(*) FILTER (date_added_utc >= $now - INTERVAL 30 DAY) AS new_leads_30d
FROM crm_contacts
WHERE date_added_utc >= $now - INTERVAL 60 DAY
GROUP BY lead_date
