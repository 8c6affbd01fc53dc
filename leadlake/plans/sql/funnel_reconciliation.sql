WITH viewed AS (
    SELECT
        lead_date,
        [sum(engaged_contacts), sum(appts_booked), sum(appts_showed), sum(opps_created),
         sum(opps_won)]::BIGINT[] AS view_counts
    FROM ($daily_lead_funnel)
    GROUP BY lead_date
),
checked AS (
    SELECT
        date_added_utc::DATE AS lead_date,
        [count(replier), count(*) FILTER (booked), count(*) FILTER (showed),
         count(*) FILTER (opened), count(*) FILTER (wins > 0)] AS check_counts
    FROM ($contact_outcomes)
    LEFT JOIN ($loosely_engaged_contacts) ON replier = contact_id
    GROUP BY lead_date
)
SELECT *, check_count - view_count AS difference
FROM (
    SELECT
        lead_date,
        unnest(['engaged', 'booked', 'showed', 'opps_created', 'opps_won']) AS stage,
        unnest(view_counts) AS view_count,
        unnest(check_counts) AS check_count
    FROM viewed
    JOIN checked USING (lead_date)
)
