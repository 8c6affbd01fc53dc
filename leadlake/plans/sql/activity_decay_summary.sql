SELECT
    decay_bucket,
    list_position(['Hot', 'Warm', 'Cooling', 'Cold', 'Dormant', 'NoActivity'], decay_bucket)
        AS bucket_order,
    count(*) AS contacts,
    min(days_since_activity) AS min_days,
    max(days_since_activity) AS max_days
FROM ($activity_decay)
GROUP BY decay_bucket
