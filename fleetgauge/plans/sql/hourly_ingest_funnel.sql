SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason LIKE 'invalid%') AS invalid_count,
       count(*) FILTER (reason = 'unknown_type') AS unknown_count,
       count(*) FILTER (reason IS NULL) AS kept_count
FROM screened_messages
GROUP BY ALL
