-- Each contact with what came of it, whenever that happened.
SELECT
    c.*,
    c.contact_id IN ($engaged_contacts) AS engaged,
    EXISTS (FROM crm_appointments a WHERE a.contact_id = c.contact_id) AS booked,
    EXISTS (FROM crm_appointments a
            WHERE a.contact_id = c.contact_id
              AND lower(a.appointment_status) IN ('showed', 'confirmed', 'completed')) AS showed,
    EXISTS (FROM crm_opportunities o WHERE o.contact_id = c.contact_id) AS opened,
    (SELECT count(*) FROM crm_opportunities o
     WHERE o.contact_id = c.contact_id AND lower(o.opp_status) = 'won') AS wins,
    (SELECT coalesce(sum(o.monetary_value), 0) FROM crm_opportunities o
     WHERE o.contact_id = c.contact_id AND lower(o.opp_status) = 'won') AS winnings
FROM crm_contacts c
