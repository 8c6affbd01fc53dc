WITH asked AS (
    SELECT conversation_id, min(date_added_utc) AS first_inbound_utc
    FROM crm_messages
    WHERE lower(direction) = 'inbound' AND date_added_utc IS NOT NULL
    GROUP BY conversation_id
),
answered AS (
    SELECT
        asked.*,
        (SELECT min(m.date_added_utc) FROM crm_messages m
         WHERE m.conversation_id = asked.conversation_id AND lower(m.direction) = 'outbound'
           AND m.date_added_utc > asked.first_inbound_utc) AS first_outbound_after_utc
    FROM asked
)
SELECT
    conversation_id,
    location_id,
    contact_id,
    conversation_type,
    first_inbound_utc,
    first_outbound_after_utc,
    (floor(epoch(first_outbound_after_utc)) - floor(epoch(first_inbound_utc)))::BIGINT
        AS response_seconds,
    $response_bucket AS response_bucket
FROM answered
JOIN crm_conversations USING (conversation_id)
