SELECT
    response_bucket,
    list_position(['<1min', '<5min', '<1hr', '<1day', '>=1day', 'no_reply'], response_bucket)
        AS bucket_order,
    count(*) AS convs,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct,
    trunc(avg(response_seconds))::BIGINT AS avg_seconds,
    min(response_seconds) AS min_seconds,
    max(response_seconds) AS max_seconds
FROM ($response_times)
GROUP BY response_bucket
