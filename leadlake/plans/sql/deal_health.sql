WITH deals AS (
    SELECT o.*, b.board_name, b.board_id IS NOT NULL AS board_known, s.stage_name,
           s.stage_id IS NOT NULL AS stage_known, count(*) OVER (PARTITION BY o.board_id) AS board_opps
    FROM crm_opportunities o
    LEFT JOIN crm_boards b ON b.board_id = o.board_id
    LEFT JOIN crm_stages s ON s.stage_id = o.stage_id
)
SELECT 'status' AS section, board_id, coalesce(nullif(opp_status, ''), '(empty)') AS item,
       if(board_known, board_name, '(unknown pipeline)') AS board_name, NULL::VARCHAR AS stage_name,
       count(*) AS opps, board_opps
FROM deals
GROUP BY ALL
UNION ALL (
    SELECT 'stage', board_id, stage_id, if(board_known, board_name, '?'),
           if(stage_known, stage_name, '(unknown stage)'), count(*) AS opps, board_opps
    FROM deals
    GROUP BY ALL
    ORDER BY opps DESC, board_id NULLS FIRST, stage_id NULLS FIRST
    LIMIT 25
)
