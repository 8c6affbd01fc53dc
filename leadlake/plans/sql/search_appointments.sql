SELECT row_number() OVER (ORDER BY start_time_utc DESC NULLS LAST, appointment_id)::INTEGER AS row_no, *
FROM crm_appointments
WHERE lower(appointment_status) IN ('noshow', 'cancelled')
QUALIFY row_no <= 10
