SELECT window_start, type_name,
       arg_min(avg_latency_ms, recency) AS avg_latency_ms,
       arg_min(median_tool_calls_count, recency) AS median_tool_calls_count,
       min(broker_ts) AS created_ts, max(broker_ts) AS updated_ts
FROM dated_records
GROUP BY ALL
