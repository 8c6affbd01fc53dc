SELECT
    row_number() OVER (ORDER BY last_message_date_utc DESC NULLS LAST, conversation_id)::INTEGER AS row_no,
    conversation_id, contact_name, contact_email, contact_phone,
    last_message_direction, last_message_type, last_message_date_utc, last_message_body
FROM crm_conversations
QUALIFY row_no <= 10
