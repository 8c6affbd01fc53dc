WITH cells (dimension, kept, cell) AS (
    SELECT 'lead_source', 10, coalesce(nullif(lead_source, ''), '(unknown)') FROM crm_contacts
    UNION ALL
    SELECT 'state_code', 10, upper(state_code) FROM crm_contacts
    UNION ALL
    SELECT 'assigned_to_user_id', 10, assigned_to_user_id FROM crm_contacts
    UNION ALL
    SELECT 'conversation_type', NULL, coalesce(nullif(conversation_type, ''), '(unknown)')
    FROM crm_conversations
    UNION ALL
    SELECT 'direction', NULL, coalesce(nullif(direction, ''), '(unknown)') FROM crm_messages
    UNION ALL
    SELECT 'message_type', 8, coalesce(nullif(message_type, ''), '(unknown)') FROM crm_messages
    UNION ALL
    SELECT 'message_status', 8, coalesce(nullif(message_status, ''), '(unknown)') FROM crm_messages
),
sized AS (SELECT *, count(*) OVER (PARTITION BY dimension) AS table_rows FROM cells)
SELECT
    dimension,
    cell AS dimension_value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, cell)::INTEGER AS value_rank,
    100 * count(*) / table_rows AS share_pct
FROM sized
WHERE cell <> ''
GROUP BY dimension, kept, table_rows, cell
QUALIFY kept IS NULL OR value_rank <= kept
