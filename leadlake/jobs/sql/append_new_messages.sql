SELECT * FROM ($first_feed_copies) WHERE message_id NOT IN (SELECT message_id FROM crm_messages)
