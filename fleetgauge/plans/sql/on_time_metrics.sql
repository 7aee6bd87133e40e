SELECT window_start, type_id, type_name,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM judged_requests JOIN agent_types ON id = type_id
WHERE NOT is_late AND window_start + INTERVAL 1 MINUTE <= (SELECT watermark FROM request_watermark)
GROUP BY ALL
