SELECT
    row_number() OVER (ORDER BY last_message_date_utc DESC NULLS LAST, conversation_id)::INTEGER AS row_no,
    *
FROM crm_conversations
WHERE lower(last_message_type) = 'type_email'
QUALIFY row_no <= 10
