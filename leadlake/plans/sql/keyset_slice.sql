SELECT row_no, (row_no + 99) // 100 AS page_no, contact_id, date_added_utc, full_name
FROM (
    SELECT *, row_number() OVER (ORDER BY date_added_utc, contact_id)::INTEGER AS row_no
    FROM crm_contacts
    WHERE date_added_utc IS NOT NULL
      AND (date_added_utc, contact_id) > (TIMESTAMPTZ '2023-12-15 15:05:00+00', 'a')
)
WHERE row_no <= 1000
