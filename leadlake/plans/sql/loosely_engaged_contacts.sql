-- The contacts who replied by the pre-load rule: exact direction, and orphans count for their sender.
SELECT DISTINCT coalesce(nullif(v.contact_id, ''), m.contact_id) AS replier
FROM crm_messages m
LEFT JOIN crm_conversations v USING (conversation_id)
WHERE m.direction = 'inbound' AND replier IS NOT NULL
