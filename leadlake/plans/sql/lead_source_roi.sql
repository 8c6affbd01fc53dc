SELECT
    coalesce(nullif(lead_source, ''), '(unknown)') AS lead_source,
    count(*) AS leads_total,
    count(*) FILTER (date_added_utc >= $now - INTERVAL 30 DAY) AS leads_last30,
    count(*) FILTER (engaged) AS engaged_contacts,
    count(*) FILTER (booked) AS appts_booked_contacts,
    count(*) FILTER (opened) AS opps_created_contacts,
    sum(wins)::BIGINT AS opps_won,
    sum(winnings)::DECIMAL(28, 2) AS value_won,
    value_won::DOUBLE / leads_total AS avg_value_per_lead,
    100 * opps_won / leads_total AS win_rate_pct,
    100 * engaged_contacts / leads_total AS engaged_pct
FROM ($contact_outcomes)
GROUP BY 1
