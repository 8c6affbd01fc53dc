SELECT
    direction,
    (dayofweek(date_added_utc) + 1)::INTEGER AS day_of_week,
    hour(date_added_utc)::INTEGER AS hour_of_day,
    message_type,
    count(*) AS msg_count,
    count(DISTINCT conversation_id) AS distinct_convs,
    count(DISTINCT contact_id) AS distinct_contacts
FROM ($stream_append_messages)
WHERE date_added_utc::DATE BETWEEN '2024-01-05' AND '2024-02-03' AND direction IS NOT NULL
GROUP BY ALL
