SELECT
    lead_week,
    row_number() OVER (ORDER BY lead_week DESC)::INTEGER AS week_rank,
    * EXCLUDE (lead_week, engaged_90d, booked_14d, booked_90d)
FROM ($funnel_cohorts)
QUALIFY week_rank <= 12
