SELECT partition_no, offset_no, recency::INTEGER AS recency,
       time_label, type_name, avg_latency_ms, median_tool_calls_count
FROM history
