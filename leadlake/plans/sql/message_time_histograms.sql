SELECT 'hour' AS axis, slot::INTEGER AS slot,
       (SELECT count(*) FROM crm_messages WHERE hour(date_added_utc) = slot) AS msgs
FROM range(24) hours (slot)
UNION ALL
SELECT 'weekday', slot::INTEGER, (SELECT count(*) FROM crm_messages WHERE isodow(date_added_utc) = slot + 1)
FROM range(7) weekdays (slot)
