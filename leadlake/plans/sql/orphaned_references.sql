WITH children AS (
    SELECT 'crm_contacts' AS table_name, MAP {'assigned_to_user_id': assigned_to_user_id} AS links
    FROM crm_contacts
    UNION ALL
    SELECT 'crm_conversations', MAP {'contact_id': contact_id} FROM crm_conversations
    UNION ALL
    SELECT 'crm_messages', MAP {'contact_id': contact_id, 'conversation_id': conversation_id}
    FROM crm_messages
    UNION ALL
    SELECT 'crm_opportunities', MAP {
        'contact_id': contact_id, 'assigned_to_user_id': assigned_to_user_id,
        'board_id': board_id, 'stage_id': stage_id}
    FROM crm_opportunities
    UNION ALL
    SELECT 'crm_appointments', MAP {'contact_id': contact_id, 'assigned_to_user_id': assigned_to_user_id}
    FROM crm_appointments
    UNION ALL
    SELECT 'crm_stages', MAP {'board_id': board_id} FROM crm_stages
),
links AS (
    SELECT table_name, unnest(map_keys(links)) AS column_name, nullif(unnest(map_values(links)), '') AS id
    FROM children
),
parents (column_name, known_id) AS (
    SELECT 'contact_id', contact_id FROM crm_contacts
    UNION ALL SELECT 'conversation_id', conversation_id FROM crm_conversations
    UNION ALL SELECT 'assigned_to_user_id', user_id FROM crm_users
    UNION ALL SELECT 'board_id', board_id FROM crm_boards
    UNION ALL SELECT 'stage_id', stage_id FROM crm_stages
),
declared (table_name, column_name, parent_table) AS (
    VALUES
        ('crm_contacts', 'assigned_to_user_id', 'crm_users'),
        ('crm_conversations', 'contact_id', 'crm_contacts'),
        ('crm_messages', 'contact_id', 'crm_contacts'),
        ('crm_messages', 'conversation_id', 'crm_conversations'),
        ('crm_opportunities', 'contact_id', 'crm_contacts'),
        ('crm_opportunities', 'assigned_to_user_id', 'crm_users'),
        ('crm_opportunities', 'board_id', 'crm_boards'),
        ('crm_opportunities', 'stage_id', 'crm_stages'),
        ('crm_appointments', 'contact_id', 'crm_contacts'),
        ('crm_appointments', 'assigned_to_user_id', 'crm_users'),
        ('crm_stages', 'board_id', 'crm_boards')
)
SELECT
    d.*,
    count(l.table_name) AS row_count,
    count(l.table_name) - count(id) AS unset_rows,
    count(id) FILTER (known_id IS NULL) AS orphaned_rows,
    count(DISTINCT id) FILTER (known_id IS NULL) AS unknown_ids
FROM declared d
LEFT JOIN links l ON l.table_name = d.table_name AND l.column_name = d.column_name
LEFT JOIN parents p ON p.column_name = d.column_name AND p.known_id = l.id
GROUP BY ALL
