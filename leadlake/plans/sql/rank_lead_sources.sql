SELECT
    row_number() OVER (ORDER BY leads_total DESC, lead_source)::INTEGER AS source_rank,
    * EXCLUDE (appts_booked_contacts)
FROM ($lead_source_roi)
QUALIFY source_rank <= 25
