SELECT
    row_number() OVER (ORDER BY date_added_utc DESC NULLS LAST, contact_id)::INTEGER AS row_no,
    contact_id, full_name, email, phone, lead_source, city, state_code,
    (SELECT u.full_name FROM crm_users u WHERE u.user_id = assigned_to_user_id) AS agent,
    date_added_utc
FROM crm_contacts
WHERE contains(lower(concat_ws(' ', full_name, email, phone)), 'velmar')
QUALIFY row_no <= 10
