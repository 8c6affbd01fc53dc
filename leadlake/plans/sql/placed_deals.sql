-- The deals whose board and stage are both known, with the days since they last moved.
SELECT o.*, board_name, stage_name, stage_position,
       $now::DATE - date_last_stage_change_utc::DATE AS days_idle
FROM crm_opportunities o
JOIN crm_boards USING (board_id)
JOIN crm_stages USING (stage_id)
