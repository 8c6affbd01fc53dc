SELECT
    row_number() OVER (ORDER BY date_added_utc DESC NULLS LAST, opportunity_id)::INTEGER AS row_no,
    opportunity_id,
    opp_name,
    opp_status,
    monetary_value,
    (SELECT full_name FROM crm_contacts c WHERE c.contact_id = o.contact_id) AS contact_name,
    (SELECT board_name FROM crm_boards b WHERE b.board_id = o.board_id) AS board_name,
    (SELECT stage_name FROM crm_stages s WHERE s.stage_id = o.stage_id) AS stage_name,
    date_added_utc
FROM crm_opportunities o
WHERE lower(opp_status) = 'won'
QUALIFY row_no <= 10
