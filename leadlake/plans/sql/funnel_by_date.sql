SELECT
    row_number() OVER (ORDER BY lead_date DESC, leads_created DESC, lead_source)::INTEGER AS row_no,
    * EXCLUDE (appts_showed)
FROM ($daily_lead_funnel)
WHERE lead_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'
QUALIFY row_no <= 100
