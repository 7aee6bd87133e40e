SELECT window_start, type_id, type_name,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM requests
GROUP BY ALL
