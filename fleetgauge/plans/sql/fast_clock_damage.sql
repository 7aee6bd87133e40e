SELECT time_bucket(INTERVAL 1 HOUR, received_ts) AS hour_start,
       count(*) FILTER (event_ts > received_ts) AS ahead_count,
       count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (is_late AND newest_capped_before < window_start + INTERVAL 150 SECOND)
           AS avoidable_count
FROM judged_requests
GROUP BY 1
