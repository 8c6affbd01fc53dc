SELECT *, 100 * inbound_conversations / greatest(conversation_count, 1) AS engagement_pct
FROM (
    SELECT
        count(*) AS contacts,
        min(date_added_utc::DATE) AS first_lead_date,
        max(date_added_utc::DATE) AS last_lead_date,
        count(DISTINCT coalesce(nullif(lead_source, ''), '(unknown)')) AS sources,
        count(DISTINCT upper(state_code)) FILTER (state_code <> '') AS states,
        count(*) FILTER (assigned_to_user_id <> '') AS assigned_contacts,
        count(DISTINCT assigned_to_user_id) FILTER (assigned_to_user_id <> '') AS agents
    FROM crm_contacts
)
POSITIONAL JOIN (
    SELECT
        count(*) AS conversation_count,
        min(last_message_date_utc::DATE) AS first_activity_date,
        max(last_message_date_utc::DATE) AS last_activity_date,
        coalesce(sum(unread_count), 0)::BIGINT AS unread_total,
        count(*) FILTER (is_starred) AS starred
    FROM crm_conversations
)
POSITIONAL JOIN (
    SELECT
        count(*) AS messages,
        min(date_added_utc::DATE) AS first_message_date,
        max(date_added_utc::DATE) AS last_message_date,
        count(*) FILTER (has_attachment) AS with_attachment,
        count(DISTINCT conversation_id) FILTER (direction = 'inbound') AS inbound_conversations
    FROM crm_messages
)
