WITH named AS (
    SELECT user_id, full_name AS agent, leads_assigned, leads_last30, msgs_outbound, msgs_out_last7,
           reply_rate_pct, opps_total, opps_won, opps_lost, value_open, value_won
    FROM ($agent_leaderboard) board
    LEFT JOIN crm_users USING (user_id)
)
SELECT 'opps_won' AS order_by, row_number() OVER (ORDER BY opps_won DESC, user_id)::INTEGER AS agent_rank, *
FROM named
QUALIFY agent_rank <= 20
UNION ALL
SELECT 'msgs_out_last7', row_number() OVER (ORDER BY msgs_out_last7 DESC, user_id)::INTEGER AS place, *
FROM named
QUALIFY place <= 10
