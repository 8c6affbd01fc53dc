SELECT assigned_to_user_id, lead_source, count(*) AS stale_leads, count(*) OVER () > 200 AS truncated
FROM ($activity_decay)
WHERE days_since_activity > 90
GROUP BY assigned_to_user_id, lead_source
ORDER BY stale_leads DESC, assigned_to_user_id NULLS FIRST, lead_source NULLS FIRST
LIMIT 200
