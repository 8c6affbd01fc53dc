WITH asked AS (
    SELECT conversation_id, min(date_added_utc) AS asked_at
    FROM crm_messages
    WHERE direction = 'inbound'
    GROUP BY conversation_id
    HAVING asked_at >= $now - INTERVAL 30 DAY
),
delays AS (
    SELECT (
        SELECT min(epoch_us(m.date_added_utc) - epoch_us(asked_at)) // 1000000
        FROM crm_messages m
        WHERE m.conversation_id = asked.conversation_id AND m.direction = 'outbound'
          AND m.date_added_utc > asked_at
    ) AS response_seconds
    FROM asked
),
overall AS (
    SELECT
        coalesce(list($response_bucket), []) AS buckets,
        count(response_seconds) AS replied,
        list(response_seconds ORDER BY response_seconds NULLS LAST) AS sorted
    FROM delays
)
SELECT
    response_bucket,
    len([b FOR b IN buckets IF b = response_bucket]) AS convs,
    100 * convs / greatest(len(buckets), 1) AS pct,
    replied,
    sorted[replied * 50 // 100 + 1] AS p50_seconds,
    sorted[replied * 90 // 100 + 1] AS p90_seconds,
    sorted[replied * 99 // 100 + 1] AS p99_seconds
FROM (
    SELECT *, unnest(['<1min', '<5min', '<1hr', '<1day', '>=1day', 'no_reply']) AS response_bucket
    FROM overall
)
