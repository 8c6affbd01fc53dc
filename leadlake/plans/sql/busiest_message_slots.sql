SELECT
    row_number() OVER (ORDER BY msg_count DESC, direction, day_of_week, hour_of_day)::INTEGER AS slot_rank,
    *
FROM (
    SELECT direction, day_of_week, hour_of_day, sum(msg_count)::BIGINT AS msg_count
    FROM ($message_heatmap)
    GROUP BY ALL
)
QUALIFY slot_rank <= 50
