SELECT 1 AS report_no, 'deal_snapshot' AS report, count(*) AS row_count FROM ($deal_snapshot)
UNION ALL SELECT 2, 'opportunities_by_stage', count(*) FROM ($opportunities_by_stage)
UNION ALL SELECT 3, 'new_leads_by_tag', count(*) FROM ($new_leads_by_tag)
UNION ALL SELECT 4, 'rank_agents', count(*) FROM ($rank_agents)
UNION ALL SELECT 5, 'response_sla', count(*) FROM ($response_sla)
UNION ALL SELECT 6, 'stale_leads_by_agent', count(*) FROM ($stale_leads_by_agent)
UNION ALL SELECT 7, 'best_tags', count(*) FROM ($best_tags)
UNION ALL SELECT 8, 'dead_lists', count(*) FROM ($dead_lists)
UNION ALL SELECT 9, 'recent_cohorts', count(*) FROM ($recent_cohorts)
UNION ALL SELECT 10, 'hourly_message_totals', count(*) FROM ($hourly_message_totals)
UNION ALL SELECT 11, 'awaiting_reply', count(*) FROM ($awaiting_reply)
UNION ALL SELECT 12, 'stale_opportunities', count(*) FROM ($stale_opportunities)
UNION ALL SELECT 13, 'daily_lead_trend', count(*) FROM ($daily_lead_trend)
UNION ALL SELECT 14, 'reply_rate_by_tag', count(*) FROM ($reply_rate_by_tag)
UNION ALL SELECT 15, 'agent_throughput', count(*) FROM ($agent_throughput)
UNION ALL SELECT 16, 'wins_ledger', count(*) FROM ($wins_ledger)
UNION ALL SELECT 17, 'conversion_stage_map', count(*) FROM ($conversion_stage_map)
UNION ALL SELECT 18, 'phone_quality', count(*) FROM ($phone_quality)
UNION ALL SELECT 19, 'tag_cooccurrence', count(*) FROM ($tag_cooccurrence)
UNION ALL SELECT 20, 'sms_touch_histogram', count(*) FROM ($sms_touch_histogram)
