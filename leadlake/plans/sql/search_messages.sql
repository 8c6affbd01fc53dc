SELECT
    conversation_id,
    row_number() OVER (thread ORDER BY date_added_utc DESC NULLS LAST, message_id)::INTEGER AS row_no,
    message_id, contact_id, direction, message_type, message_status, body, date_added_utc,
    count(*) OVER thread > 20 AS has_more
FROM crm_messages
WHERE lower(message_type) = 'type_sms'
WINDOW thread AS (PARTITION BY conversation_id)
QUALIFY row_no <= 20
