SELECT
    board_name,
    stage_name,
    stage_position,
    count(*) AS opps,
    sum(monetary_value)::DECIMAL(28, 2) AS total_value,
    trunc(avg(days_idle))::BIGINT AS avg_days_idle,
    nullif(least(row_number() OVER fullest, 11), 11)::INTEGER AS bottleneck_rank
FROM ($placed_deals)
GROUP BY board_name, stage_name, stage_position
WINDOW fullest AS (
    ORDER BY count(*) DESC, board_name NULLS FIRST, stage_name NULLS FIRST, stage_position NULLS FIRST
)
