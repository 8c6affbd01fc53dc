WITH unanswered AS (
    SELECT conversation_id, max(date_added_utc) AS last_inbound_utc
    FROM crm_messages asked
    WHERE lower(direction) = 'inbound' AND NOT EXISTS (
        FROM crm_messages m
        WHERE m.conversation_id = asked.conversation_id AND lower(m.direction) = 'outbound'
          AND m.date_added_utc >= asked.date_added_utc
    )
    GROUP BY conversation_id
)
SELECT
    row_number() OVER (ORDER BY last_inbound_utc DESC, conversation_id)::INTEGER AS row_no,
    conversation_id,
    contact_name,
    last_inbound_utc,
    date_diff('hour', last_inbound_utc, $now) AS hours_since_reply,
    u.full_name AS assigned_to
FROM unanswered
JOIN crm_conversations USING (conversation_id)
LEFT JOIN crm_contacts USING (contact_id)
LEFT JOIN crm_users u ON u.user_id = assigned_to_user_id
WHERE last_inbound_utc >= $now - INTERVAL 24 HOUR
QUALIFY row_no <= 25
