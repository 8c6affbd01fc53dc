SELECT
    board_name,
    count(*) AS total_opps,
    count(*) FILTER (regexp_matches(lower(stage_name), 'sold|closed|won')) AS closed_stage,
    count(*) FILTER (contains(lower(stage_name), 'appointment')) AS appointment_stage,
    count(*) FILTER (regexp_matches(lower(stage_name), 'respond|reply')) AS respond_stage,
    count(*) FILTER (contains(lower(stage_name), 'sms')) AS sms_stage
FROM ($placed_deals)
GROUP BY board_name
