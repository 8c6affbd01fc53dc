SELECT
    dimension,
    coalesce(nullif(cell, ''), '(unknown)') AS dimension_value,
    count(*) AS convs,
    count(response_seconds) AS answered,
    median(response_seconds) AS median_seconds
FROM (
    SELECT
        response_seconds,
        unnest(['agent', 'conversation_type', 'day_of_week', 'hour_of_day']) AS dimension,
        unnest([
            assigned_to_user_id,
            conversation_type,
            (dayofweek(first_inbound_utc) + 1)::VARCHAR,
            hour(first_inbound_utc)::VARCHAR
        ]) AS cell
    FROM ($response_times) responses
    LEFT JOIN crm_contacts USING (contact_id)
)
GROUP BY ALL
