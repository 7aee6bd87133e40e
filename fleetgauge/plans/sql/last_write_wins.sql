SELECT type_name, time_label,
       arg_min(avg_latency_ms, recency) AS avg_latency_ms,
       arg_min(median_tool_calls_count, recency) AS median_tool_calls_count,
       max(broker_ts) AS broker_ts,
       count(*) - 1 AS overwritten
FROM records
GROUP BY ALL
