SELECT
    (dayofweek(date_added_utc) + 1)::INTEGER AS day_of_week,
    strftime(date_added_utc, '%a') AS day_label,
    count(*) FILTER (hour = 0) AS h00, count(*) FILTER (hour = 1) AS h01,
    count(*) FILTER (hour = 2) AS h02, count(*) FILTER (hour = 3) AS h03,
    count(*) FILTER (hour = 4) AS h04, count(*) FILTER (hour = 5) AS h05,
    count(*) FILTER (hour = 6) AS h06, count(*) FILTER (hour = 7) AS h07,
    count(*) FILTER (hour = 8) AS h08, count(*) FILTER (hour = 9) AS h09,
    count(*) FILTER (hour = 10) AS h10, count(*) FILTER (hour = 11) AS h11,
    count(*) FILTER (hour = 12) AS h12, count(*) FILTER (hour = 13) AS h13,
    count(*) FILTER (hour = 14) AS h14, count(*) FILTER (hour = 15) AS h15,
    count(*) FILTER (hour = 16) AS h16, count(*) FILTER (hour = 17) AS h17,
    count(*) FILTER (hour = 18) AS h18, count(*) FILTER (hour = 19) AS h19,
    count(*) FILTER (hour = 20) AS h20, count(*) FILTER (hour = 21) AS h21,
    count(*) FILTER (hour = 22) AS h22, count(*) FILTER (hour = 23) AS h23
FROM (SELECT *, hour(date_added_utc) AS hour FROM crm_messages)
WHERE lower(direction) = 'outbound' AND date_added_utc IS NOT NULL
GROUP BY ALL
