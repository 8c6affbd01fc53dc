WITH messages AS (
    SELECT
        conversation_id, message_type, date_added_utc AS sent, lower(direction) AS direction,
        min(date_added_utc) FILTER (lower(direction) = 'inbound')
            OVER (PARTITION BY conversation_id) AS opened
    FROM ($stream_append_messages)
)
SELECT
    conversation_id,
    count(*) AS messages,
    count(*) FILTER (direction = 'inbound') AS inbound,
    count(*) FILTER (direction = 'outbound') AS outbound,
    count(*) FILTER (direction = 'outbound' AND lower(message_type) = 'type_sms') AS texts,
    min(opened) AS first_inbound_utc,
    min(sent) FILTER (direction = 'outbound' AND sent > opened) AS first_outbound_after_utc,
    max(sent) FILTER (direction = 'outbound') AS last_outbound_utc,
    max(sent) AS last_message_utc
FROM messages
GROUP BY conversation_id
