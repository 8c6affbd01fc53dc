WITH summed AS (
    SELECT
        lead_date,
        lead_source,
        [sum(leads_created), sum(engaged_contacts), sum(opps_created), sum(opps_won)]::BIGINT[] AS sums,
        count(DISTINCT lead_date) AS day_count
    FROM ($daily_lead_funnel)
    WHERE lead_date::TIMESTAMPTZ >= $now - INTERVAL 30 DAY
    GROUP BY GROUPING SETS ((lead_date, lead_source), ())
    HAVING count(*) > 0
)
SELECT lead_date, lead_source, stage, contacts, 100 * contacts / sums[1] AS pct_of_leads, day_count
FROM (SELECT *, unnest(['Leads', 'Engaged', 'Opps', 'Won']) AS stage, unnest(sums) AS contacts FROM summed)
