WITH lags AS (
    SELECT
        c.date_added_utc::DATE - dayofweek(c.date_added_utc::DATE)::INTEGER AS lead_week,
        (SELECT min(m.date_added_utc)::DATE
         FROM crm_messages m JOIN crm_conversations v USING (conversation_id)
         WHERE v.contact_id = c.contact_id AND lower(m.direction) = 'inbound'
        ) - c.date_added_utc::DATE AS engaged,
        (SELECT min(a.date_added_utc)::DATE FROM crm_appointments a WHERE a.contact_id = c.contact_id
        ) - c.date_added_utc::DATE AS booked,
        (SELECT min(o.date_added_utc)::DATE FROM crm_opportunities o WHERE o.contact_id = c.contact_id
        ) - c.date_added_utc::DATE AS opp,
        (SELECT min(o.date_closed_utc)::DATE FROM crm_opportunities o
         WHERE o.contact_id = c.contact_id AND lower(o.opp_status) = 'won'
        ) - c.date_added_utc::DATE AS won
    FROM crm_contacts c
    WHERE c.date_added_utc IS NOT NULL
)
SELECT
    lead_week,
    count(*) AS leads_in_cohort,
    count(*) FILTER (engaged <= 7) AS engaged_7d,
    count(*) FILTER (engaged <= 30) AS engaged_30d,
    count(*) FILTER (engaged <= 90) AS engaged_90d,
    count(*) FILTER (booked <= 14) AS booked_14d,
    count(*) FILTER (booked <= 30) AS booked_30d,
    count(*) FILTER (booked <= 90) AS booked_90d,
    count(*) FILTER (opp <= 30) AS opp_30d,
    count(*) FILTER (opp <= 90) AS opp_90d,
    count(*) FILTER (won <= 30) AS won_30d,
    count(*) FILTER (won <= 90) AS won_90d,
    100 * engaged_7d / leads_in_cohort AS engaged_7d_pct,
    100 * won_90d / leads_in_cohort AS won_90d_pct
FROM lags
GROUP BY lead_week
