WITH people AS (
    SELECT 'crm_contacts' AS table_name, contact_id AS row_id, email, phone, address1,
           NULL::VARCHAR AS body, full_name, tag_list
    FROM crm_contacts
    UNION ALL
    SELECT 'crm_conversations', conversation_id, contact_email, contact_phone, NULL,
           last_message_body, contact_name, NULL
    FROM crm_conversations
    UNION ALL
    SELECT 'crm_messages', message_id, NULL, NULL, NULL, body, NULL, NULL FROM crm_messages
),
treated AS (
    SELECT
        table_name,
        row_id,
        [rpad(cell[1:4], least(length(cell), 16)::INTEGER, '*')
         FOR cell IN [email, phone, address1, body]] AS masked,
        [if(length(cell) > 80, cell[1:80] || '...', cell) FOR cell IN [full_name, tag_list]] AS cut
    FROM people
)
SELECT table_name, row_id, masked[1] AS email, masked[2] AS phone, masked[3] AS address1,
       masked[4] AS body, cut[1] AS full_name, cut[2] AS tag_list
FROM treated
