SELECT view_id, type_name, time_label, avg_latency_ms, median_tool_calls_count
FROM view_records
QUALIFY recency = min(recency) OVER (PARTITION BY view_id, type_name)
