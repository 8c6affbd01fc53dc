WITH sample_sizes(view_name, size) AS (
    VALUES ('daily_lead_funnel', 3), ('funnel_cohorts', 5), ('activity_decay', 6),
           ('response_times', 6), ('agent_leaderboard', 5), ('lead_source_roi', 5),
           ('message_heatmap', 5), ('tag_engagement', 10)
), lines(view_name, label, measure, extra, place, eligible, n_rows) AS (
    SELECT 'daily_lead_funnel', lead_date || '|' || lead_source, leads_created::DOUBLE,
           opps_won::DOUBLE, $now::DATE - lead_date, true, 1
    FROM ($daily_lead_funnel)
    UNION ALL
    SELECT 'funnel_cohorts', lead_week::VARCHAR, leads_in_cohort, won_90d, $now::DATE - lead_week,
           true, 1
    FROM ($funnel_cohorts)
    UNION ALL
    SELECT 'activity_decay', decay_bucket, count(*), NULL,
           list_position(['Hot', 'Warm', 'Cooling', 'Cold', 'Dormant', 'NoActivity'], decay_bucket),
           true, count(*)
    FROM ($activity_decay) GROUP BY decay_bucket
    UNION ALL
    SELECT 'response_times', response_bucket, count(*), NULL, 0, true, count(*)
    FROM ($response_times) GROUP BY response_bucket
    UNION ALL
    SELECT 'agent_leaderboard', user_id, leads_assigned, reply_rate_pct, 0, true, 1
    FROM ($agent_leaderboard)
    UNION ALL
    SELECT 'lead_source_roi', lead_source, leads_total, value_won, 0, true, 1
    FROM ($lead_source_roi)
    UNION ALL
    SELECT 'message_heatmap', day_of_week || '|' || hour_of_day, msg_count, NULL, 0,
           lower(direction) = 'outbound', 1
    FROM ($message_heatmap)
    UNION ALL
    SELECT 'tag_engagement', tag_slug, engaged_pct, contacts, 0, contacts >= 500, 1
    FROM ($tag_engagement)
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY view_name ORDER BY place, measure DESC, label) AS n
    FROM lines JOIN sample_sizes USING (view_name)
    WHERE eligible
    QUALIFY n <= size
), totals AS (
    SELECT view_name, sum(n_rows) AS total FROM lines GROUP BY view_name
)
SELECT view_name, coalesce(n, 0)::INTEGER AS row_no, label, measure, extra,
       coalesce(total, 0)::BIGINT AS view_rows
FROM sample_sizes LEFT JOIN shown USING (view_name) LEFT JOIN totals USING (view_name)
