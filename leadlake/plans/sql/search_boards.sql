SELECT
    board_id, stage_id, b.location_id, board_name, date_added_utc, date_updated_utc,
    stage_name, stage_position, show_in_funnel, show_in_pie_chart
FROM crm_boards b LEFT JOIN crm_stages USING (board_id)
WHERE b.location_id = 'xGdbOCpxDfL'
