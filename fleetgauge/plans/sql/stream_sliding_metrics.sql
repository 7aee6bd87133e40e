WITH placed AS (
    SELECT * REPLACE (window_start - to_minutes(unnest(range(5))) AS window_start) FROM requests
)
SELECT window_start, type_id,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM placed
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT watermark FROM request_watermark)
GROUP BY ALL
