SELECT window_start, type_name,
       arg_min(avg_latency_ms, recency) AS avg_latency_ms,
       arg_min(median_tool_calls_count, recency) AS median_tool_calls_count
FROM dated_records
GROUP BY window_start, type_name
QUALIFY dense_rank() OVER (ORDER BY window_start DESC) <= 30
