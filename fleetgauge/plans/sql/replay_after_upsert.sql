SELECT window_start, type_id, old_name, new_name,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM valid_events JOIN upserted_types ON id = type_id
WHERE old_name IS DISTINCT FROM new_name
GROUP BY ALL
