-- The contacts with an inbound message in one of their conversations.
SELECT DISTINCT v.contact_id
FROM crm_conversations v
WHERE v.contact_id IS NOT NULL
  AND v.conversation_id IN (SELECT conversation_id FROM crm_messages WHERE lower(direction) = 'inbound')
