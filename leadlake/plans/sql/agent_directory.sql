SELECT
    user_id, full_name, email, leads_assigned, leads_last7, leads_last30,
    msgs_outbound, msgs_inbound, msgs_out_last7,
    if(msgs_outbound = 0, 0, round(10000 * msgs_inbound / msgs_outbound) / 100) AS reply_rate_pct,
    appts_booked, opps_total, opps_won, value_won,
    nullif(least(row_number() OVER by_activity, 16), 16)::INTEGER AS activity_rank,
    count(*) OVER () AS team_agents,
    sum(leads_assigned) OVER ()::BIGINT AS team_leads,
    sum(msgs_outbound) OVER ()::BIGINT AS team_outbound,
    sum(msgs_out_last7) OVER ()::BIGINT AS team_out_last7
FROM ($agent_leaderboard) board
LEFT JOIN crm_users USING (user_id)
WINDOW by_activity AS (ORDER BY msgs_out_last7 DESC, leads_assigned DESC, user_id)
