SELECT row_number() OVER (ORDER BY outbound_7d DESC, agent NULLS FIRST)::INTEGER AS agent_rank, *
FROM (
    SELECT
        u.full_name AS agent,
        count(DISTINCT conversation_id) AS convs,
        count(*) FILTER (lower(direction) = 'outbound') AS outbound_7d,
        count(*) FILTER (lower(direction) = 'inbound') AS inbound_7d,
        round(10 * outbound_7d / 7) / 10 AS avg_outbound_per_day
    FROM crm_users u
    JOIN crm_contacts c ON c.assigned_to_user_id = u.user_id
    JOIN crm_conversations v ON v.contact_id = c.contact_id
    JOIN crm_messages m USING (conversation_id)
    WHERE m.date_added_utc >= $now - INTERVAL 7 DAY
    GROUP BY agent
)
QUALIFY agent_rank <= 10
