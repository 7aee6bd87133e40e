SELECT window_start, type_id, count(*) AS request_count,
       sum(latency_ms) / count(*) AS mean_latency_ms
FROM requests
GROUP BY ALL
