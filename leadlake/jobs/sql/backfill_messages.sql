SELECT message_id, conversation_id, direction, m.date_added_utc, v.contact_id AS driver_contact_id,
       v.location_id AS driver_location_id, last_message_date_utc
FROM crm_messages m
JOIN crm_conversations v USING (conversation_id)
WHERE last_message_date_utc >= $now - INTERVAL 90 DAY
