SELECT board_name, opp_status, count(*) AS opps,
       count(*) FILTER (o.date_added_utc >= $now - INTERVAL 7 DAY) AS added_last_7d
FROM crm_opportunities o
LEFT JOIN crm_boards USING (board_id)
GROUP BY ALL
