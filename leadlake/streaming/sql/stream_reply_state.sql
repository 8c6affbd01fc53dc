WITH moments AS (
    SELECT
        conversation_id,
        if(lower(direction) = 'inbound', date_added_utc, NULL) AS received,
        if(lower(direction) = 'outbound', date_added_utc, NULL) AS sent,
        min(received) OVER (PARTITION BY conversation_id) AS first_inbound_utc
    FROM message_feed
)
SELECT
    conversation_id,
    first_inbound_utc,
    min(sent) FILTER (sent > first_inbound_utc) AS first_outbound_after_utc,
    (floor(epoch(first_outbound_after_utc)) - floor(epoch(first_inbound_utc)))::BIGINT
        AS response_seconds,
    max(received) AS last_inbound_utc,
    max(sent) AS last_outbound_utc,
    coalesce(last_outbound_utc < last_inbound_utc, true) AS is_waiting
FROM moments
WHERE first_inbound_utc IS NOT NULL
GROUP BY conversation_id, first_inbound_utc
