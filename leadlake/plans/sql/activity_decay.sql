WITH latest AS (
    SELECT
        c.contact_id,
        c.assigned_to_user_id,
        c.lead_source,
        greatest(
            c.date_updated_utc,
            (SELECT max(v.last_message_date_utc) FROM crm_conversations v
             WHERE v.contact_id = c.contact_id),
            (SELECT max(coalesce(o.date_updated_utc, o.date_added_utc)) FROM crm_opportunities o
             WHERE o.contact_id = c.contact_id),
            (SELECT max(a.start_time_utc) FROM crm_appointments a WHERE a.contact_id = c.contact_id)
        ) AS last_activity_utc
    FROM crm_contacts c
)
SELECT
    *,
    $now::DATE - last_activity_utc::DATE AS days_since_activity,
    CASE
        WHEN days_since_activity > 180 THEN 'Dormant'
        WHEN days_since_activity > 90 THEN 'Cold'
        WHEN days_since_activity > 30 THEN 'Cooling'
        WHEN days_since_activity > 7 THEN 'Warm'
        WHEN days_since_activity IS NOT NULL THEN 'Hot'
        ELSE 'NoActivity'
    END AS decay_bucket
FROM latest
