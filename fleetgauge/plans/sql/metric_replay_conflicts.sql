SELECT window_start, type_name, count(*) AS record_count,
       count(DISTINCT (avg_latency_ms, median_tool_calls_count)) AS version_count,
       min(avg_latency_ms) AS min_avg_latency_ms, max(avg_latency_ms) AS max_avg_latency_ms
FROM dated_records
GROUP BY window_start, type_name
HAVING version_count > 1
