SELECT type_name, window_start, avg_latency_ms, median_tool_calls_count,
       count(*) OVER (PARTITION BY type_name) AS records_seen
FROM dated_records
QUALIFY row_number() OVER (PARTITION BY type_name ORDER BY window_start DESC, recency) = 1
