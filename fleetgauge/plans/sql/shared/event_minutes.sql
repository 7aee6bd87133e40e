-- A formatted double is rounded by its exact binary value, with ties to even.
SELECT window_start, type_id, type_name,
       strftime(window_start AT TIME ZONE 'UTC', '%H:%M') AS time_label,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM valid_events JOIN agent_types ON id = type_id
GROUP BY ALL
