WITH work AS (
    SELECT assigned_to_user_id AS user_id, 'lead' AS kind, NULL AS state, date_added_utc AS added,
           NULL::DECIMAL(18, 2) AS amount
    FROM crm_contacts
    UNION ALL
    SELECT c.assigned_to_user_id, 'message', lower(m.direction), m.date_added_utc, NULL
    FROM crm_messages m
    JOIN crm_conversations v USING (conversation_id)
    JOIN crm_contacts c ON c.contact_id = v.contact_id
    UNION ALL
    SELECT assigned_to_user_id, 'booking', lower(appointment_status), NULL, NULL FROM crm_appointments
    UNION ALL
    SELECT assigned_to_user_id, 'deal', coalesce(lower(opp_status), ''), NULL, monetary_value
    FROM crm_opportunities
)
SELECT
    user_id,
    count(*) FILTER (kind = 'lead') AS leads_assigned,
    count(*) FILTER (kind = 'lead' AND added >= $now - INTERVAL 7 DAY) AS leads_last7,
    count(*) FILTER (kind = 'lead' AND added >= $now - INTERVAL 30 DAY) AS leads_last30,
    count(*) FILTER (kind = 'message' AND state = 'outbound') AS msgs_outbound,
    count(*) FILTER (kind = 'message' AND state = 'inbound') AS msgs_inbound,
    count(*) FILTER (kind = 'message' AND state = 'outbound' AND added >= $now - INTERVAL 7 DAY)
        AS msgs_out_last7,
    if(msgs_outbound = 0, 0, 100 * msgs_inbound / msgs_outbound) AS reply_rate_pct,
    count(*) FILTER (kind = 'booking') AS appts_booked,
    count(*) FILTER (kind = 'booking' AND state IN ('showed', 'confirmed', 'completed')) AS appts_showed,
    count(*) FILTER (kind = 'deal') AS opps_total,
    count(*) FILTER (kind = 'deal' AND state = 'won') AS opps_won,
    count(*) FILTER (kind = 'deal' AND state = 'lost') AS opps_lost,
    coalesce(sum(amount) FILTER (state NOT IN ('won', 'lost', 'abandoned')), 0)::DECIMAL(28, 2)
        AS value_open,
    coalesce(sum(amount) FILTER (state = 'won'), 0)::DECIMAL(28, 2) AS value_won
FROM work
WHERE user_id <> ''
GROUP BY user_id
