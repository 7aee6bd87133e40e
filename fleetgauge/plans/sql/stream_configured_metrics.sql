WITH placed AS (
    SELECT * REPLACE (time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start) FROM valid_events
)
SELECT window_start, type_id, type_name,
       strftime(window_start AT TIME ZONE 'Asia/Kathmandu', '%H:%M') AS time_label,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM placed JOIN agent_types ON id = type_id
WHERE window_start + INTERVAL 1500 SECOND <= (SELECT max(event_ts) FROM valid_events)
GROUP BY ALL
