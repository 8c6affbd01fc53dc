SELECT
    count(*) FILTER (phone IS NULL OR phone = '') AS no_phone,
    count(*) FILTER (length(phone) BETWEEN 1 AND 9) AS invalid_short,
    count(*) FILTER (phone[1:2] = '+1') AS e164_us_format,
    count(*) FILTER (phone[1] NOT IN ('', '+')) AS non_e164,
    count(*) AS total
FROM (SELECT rtrim(phone, ' ') AS phone FROM crm_contacts)
