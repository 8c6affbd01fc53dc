SELECT
    row_number() OVER (ORDER BY date_added_utc DESC NULLS LAST, message_id)::INTEGER AS row_no,
    message_id, date_added_utc, direction, message_type,
    (SELECT full_name FROM crm_contacts c WHERE c.contact_id = m.contact_id) AS contact_name,
    body
FROM crm_messages m
QUALIFY row_no <= 20
