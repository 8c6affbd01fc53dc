SELECT *, sum(msgs) OVER (PARTITION BY hour_of_day)::BIGINT AS hour_msgs
FROM (
    SELECT hour_of_day, upper(message_type) AS message_type, sum(msg_count)::BIGINT AS msgs
    FROM ($message_heatmap)
    WHERE lower(direction) = 'outbound'
    GROUP BY ALL
)
