SELECT
    row_number() OVER (ORDER BY full_name NULLS LAST, user_id)::INTEGER AS row_no,
    user_id, location_id, full_name, email, phone, user_role, role_type, is_active, date_added_utc
FROM crm_users
WHERE location_id = 'VNNWD0nzopK'
QUALIFY row_no <= 100
