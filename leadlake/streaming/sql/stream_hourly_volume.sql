SELECT date_trunc('hour', date_added_utc) AS hour_start_utc, direction, message_type, count(*) AS msg_count
FROM ($first_feed_copies)
WHERE date_added_utc IS NOT NULL AND direction IS NOT NULL
GROUP BY ALL
