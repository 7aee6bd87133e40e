WITH hours AS (
    SELECT hour_start, type_id, count(*) AS request_count,
           sum(latency_ms) / count(*) AS mean_latency_ms
    FROM requests
    GROUP BY ALL
)
SELECT today.*,
       coalesce(earlier.request_count, 0) AS previous_count,
       earlier.mean_latency_ms AS previous_mean_ms,
       today.mean_latency_ms / earlier.mean_latency_ms AS latency_ratio
FROM hours AS today
LEFT JOIN hours AS earlier
  ON earlier.type_id = today.type_id AND earlier.hour_start = today.hour_start - INTERVAL 24 HOUR
