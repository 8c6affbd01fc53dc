WITH leads AS (
    SELECT
        c.date_added_utc::DATE AS lead_date,
        coalesce(nullif(c.lead_source, ''), '(unknown)') AS lead_source,
        c.contact_id IN ($engaged_contacts) AS engaged,
        EXISTS (FROM crm_appointments a
                WHERE a.contact_id = c.contact_id AND a.date_added_utc IS NOT NULL) AS booked,
        EXISTS (FROM crm_appointments a
                WHERE a.contact_id = c.contact_id AND a.start_time_utc IS NOT NULL
                  AND lower(a.appointment_status) IN ('showed', 'confirmed', 'completed')) AS showed,
        EXISTS (FROM crm_opportunities o
                WHERE o.contact_id = c.contact_id AND o.date_added_utc IS NOT NULL) AS opened,
        EXISTS (FROM crm_opportunities o
                WHERE o.contact_id = c.contact_id AND o.date_closed_utc IS NOT NULL
                  AND lower(o.opp_status) = 'won') AS won
    FROM crm_contacts c
    WHERE c.date_added_utc IS NOT NULL
)
SELECT
    lead_date,
    lead_source,
    count(*) AS leads_created,
    count(*) FILTER (engaged) AS engaged_contacts,
    count(*) FILTER (booked) AS appts_booked,
    count(*) FILTER (showed) AS appts_showed,
    count(*) FILTER (opened) AS opps_created,
    count(*) FILTER (won) AS opps_won,
    100 * engaged_contacts / leads_created AS engaged_pct,
    100 * appts_booked / leads_created AS booked_pct,
    100 * opps_won / leads_created AS won_pct
FROM leads
GROUP BY lead_date, lead_source
