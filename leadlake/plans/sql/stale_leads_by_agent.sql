SELECT row_number() OVER (ORDER BY cold + dormant DESC, agent NULLS FIRST)::INTEGER AS agent_rank, *
FROM (
    SELECT
        full_name AS agent,
        count(*) FILTER (days_since_activity BETWEEN 91 AND 180) AS cold,
        count(*) FILTER (days_since_activity > 180) AS dormant,
        count(*) AS total_assigned
    FROM ($activity_decay)
    LEFT JOIN crm_users ON user_id = assigned_to_user_id
    WHERE assigned_to_user_id <> ''
    GROUP BY agent
)
QUALIFY agent_rank <= 10
