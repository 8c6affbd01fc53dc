SELECT 'home' AS page, 'kpi_totals' AS dataset, count(*) AS row_count FROM ($kpi_totals)
UNION ALL SELECT 'home', 'daily_lead_trend', count(*) FROM ($daily_lead_trend)
UNION ALL SELECT 'home', 'response_sla', count(*) FROM ($response_sla)
UNION ALL SELECT 'home', 'activity_decay_summary', count(*) FROM ($activity_decay_summary)
UNION ALL SELECT 'funnel', 'funnel_window', count(*) FROM ($funnel_window)
UNION ALL SELECT 'agents', 'agent_directory', count(*) FROM ($agent_directory)
UNION ALL SELECT 'engagement', 'response_sla', count(*) FROM ($response_sla)
UNION ALL SELECT 'engagement', 'heatmap_matrix', count(*) FROM ($heatmap_matrix)
UNION ALL SELECT 'engagement', 'hourly_message_totals', count(*) FROM ($hourly_message_totals)
UNION ALL SELECT 'tags', 'tag_performance', count(*) FROM ($tag_performance)
UNION ALL SELECT 'boards', 'board_overview', count(*) FROM ($board_overview)
UNION ALL SELECT 'boards', 'opportunities_by_stage', count(*) FROM ($opportunities_by_stage)
UNION ALL SELECT 'boards', 'wins_ledger', count(*) FROM ($wins_ledger)
