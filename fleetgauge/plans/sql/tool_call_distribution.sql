SELECT type_id, tool_calls_count, count(*) AS request_count,
       sum(count(*)) OVER (PARTITION BY type_id ORDER BY tool_calls_count)
           / sum(count(*)) OVER (PARTITION BY type_id) AS cumulative_share,
       sum(latency_ms) / count(*) AS mean_latency_ms
FROM requests
GROUP BY type_id, tool_calls_count
