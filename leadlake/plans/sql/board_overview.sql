SELECT
    board_name,
    count(*) FILTER (kind = 'stage') AS stages,
    count(*) FILTER (kind = 'deal') AS opps,
    count(*) FILTER (status = 'open') AS open_opps,
    count(*) FILTER (status = 'lost') AS lost_opps,
    count(*) FILTER (status = 'won') AS won_opps
FROM (
    SELECT board_name, 'deal' AS kind, lower(opp_status) AS status
    FROM crm_opportunities LEFT JOIN crm_boards USING (board_id)
    UNION ALL
    SELECT board_name, 'stage', NULL FROM crm_stages JOIN crm_boards USING (board_id)
    UNION ALL
    SELECT board_name, 'board', NULL FROM crm_boards
)
GROUP BY board_name
