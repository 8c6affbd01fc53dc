WITH dated AS (
    SELECT *, date_added_utc::DATE AS day
    FROM ($stream_append_messages)
    WHERE date_added_utc IS NOT NULL AND direction IS NOT NULL
)
SELECT
    period,
    CASE period
        WHEN 'day' THEN day
        WHEN 'week' THEN day - dayofweek(day)::INTEGER
        WHEN 'month' THEN date_trunc('month', day)::DATE
    END AS period_start,
    direction,
    count(*) AS msg_count,
    count(DISTINCT conversation_id) AS distinct_convs,
    count(DISTINCT contact_id) AS distinct_contacts
FROM dated, unnest(['day', 'week', 'month', 'all']) AS periods(period)
GROUP BY ALL
