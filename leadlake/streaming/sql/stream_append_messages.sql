SELECT *, false AS is_new FROM crm_messages
UNION ALL
SELECT * EXCLUDE (feed_no), true FROM ($append_new_messages)
