SELECT
    row_number() OVER (ORDER BY count(*) DESC, board_name NULLS FIRST, stage_name NULLS FIRST)::INTEGER
        AS stage_rank,
    board_name,
    stage_name,
    count(*) AS stale_opps,
    trunc(avg(days_idle))::BIGINT AS avg_days_since_move
FROM ($placed_deals)
WHERE lower(opp_status) = 'open' AND date_last_stage_change_utc < $now - INTERVAL 30 DAY
GROUP BY board_name, stage_name
QUALIFY stage_rank <= 15
