-- An expression: the bucket of response_seconds.
CASE
    WHEN response_seconds >= 86400 THEN '>=1day'
    WHEN response_seconds >= 3600 THEN '<1day'
    WHEN response_seconds >= 300 THEN '<1hr'
    WHEN response_seconds >= 60 THEN '<5min'
    WHEN response_seconds >= 0 THEN '<1min'
    ELSE 'no_reply'
END
