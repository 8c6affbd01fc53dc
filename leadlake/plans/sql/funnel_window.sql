SELECT
    lead_date,
    stage,
    contacts,
    100 * contacts / max(contacts) FILTER (stage = 'Leads') OVER (PARTITION BY lead_date) AS pct_of_leads,
    day_count
FROM (
    SELECT lead_date, stage, day_count, sum(contacts)::BIGINT AS contacts
    FROM ($funnel_window_by_source)
    GROUP BY ALL
)
