SELECT window_start, type_id, type_name, (window_start AT TIME ZONE 'UTC')::DATE AS event_date,
       time_label, event_count, avg_latency_ms, median_tool_calls_count
FROM event_minutes
