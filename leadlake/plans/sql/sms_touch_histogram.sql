WITH touches AS (
    SELECT (
        SELECT count(*)
        FROM crm_messages m JOIN crm_conversations v USING (conversation_id)
        WHERE v.contact_id = c.contact_id AND lower(direction) = 'outbound'
          AND lower(message_type) = 'type_sms'
    ) AS texts
    FROM crm_contacts c
)
SELECT
    ['0_no_msgs', '1_msg', '2_3_msgs', '4_5_msgs', '6_10_msgs', 'over_10'][bucket_order] AS bucket,
    bucket_order,
    count(*) AS contacts
FROM (SELECT len([n FOR n IN [0, 1, 2, 4, 6, 11] IF texts >= n])::INTEGER AS bucket_order FROM touches)
GROUP BY bucket_order
