SELECT
    opportunity_id,
    row_number() OVER (
        ORDER BY coalesce(date_closed_utc, date_added_utc) DESC NULLS LAST, opportunity_id
    ) AS ledger_no,
    opp_name,
    (SELECT full_name FROM crm_users WHERE user_id = o.assigned_to_user_id) AS agent,
    (SELECT board_name FROM crm_boards b WHERE b.board_id = o.board_id) AS board_name,
    date_added_utc,
    date_closed_utc,
    date_closed_utc::DATE - date_added_utc::DATE AS days_to_close
FROM crm_opportunities o
WHERE lower(opp_status) = 'won'
