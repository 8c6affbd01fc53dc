SELECT 'contact_tags' AS object_name, 'table' AS kind, count(*) AS row_count,
       NULL::TIMESTAMPTZ AS latest_extracted_at_utc
FROM ($build_contact_tags)
UNION ALL SELECT 'crm_contacts', 'table', count(*), max(extracted_at_utc) FROM crm_contacts
UNION ALL SELECT 'crm_conversations', 'table', count(*), max(extracted_at_utc) FROM crm_conversations
UNION ALL SELECT 'crm_messages', 'table', count(*), max(extracted_at_utc) FROM crm_messages
UNION ALL SELECT 'crm_opportunities', 'table', count(*), max(extracted_at_utc) FROM crm_opportunities
UNION ALL SELECT 'crm_appointments', 'table', count(*), max(extracted_at_utc) FROM crm_appointments
UNION ALL SELECT 'crm_users', 'table', count(*), max(extracted_at_utc) FROM crm_users
UNION ALL SELECT 'crm_boards', 'table', count(*), max(extracted_at_utc) FROM crm_boards
UNION ALL SELECT 'crm_stages', 'table', count(*), max(extracted_at_utc) FROM crm_stages
UNION ALL SELECT 'daily_lead_funnel', 'view', count(*), NULL FROM ($daily_lead_funnel)
UNION ALL SELECT 'funnel_cohorts', 'view', count(*), NULL FROM ($funnel_cohorts)
UNION ALL SELECT 'agent_leaderboard', 'view', count(*), NULL FROM ($agent_leaderboard)
UNION ALL SELECT 'lead_source_roi', 'view', count(*), NULL FROM ($lead_source_roi)
UNION ALL SELECT 'response_times', 'view', count(*), NULL FROM ($response_times)
UNION ALL SELECT 'message_heatmap', 'view', count(*), NULL FROM ($message_heatmap)
UNION ALL SELECT 'tag_engagement', 'view', count(*), NULL FROM ($tag_engagement)
UNION ALL SELECT 'activity_decay', 'view', count(*), NULL FROM ($activity_decay)
