SELECT window_start, type_id,
       count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (NOT is_late) AS on_time_count,
       sum(latency_ms) / count(*) AS full_mean_ms,
       median(tool_calls_count::DOUBLE) AS full_median_calls,
       sum(latency_ms) FILTER (NOT is_late) / on_time_count AS on_time_mean_ms,
       median(tool_calls_count::DOUBLE) FILTER (NOT is_late) AS on_time_median_calls
FROM judged_requests JOIN agent_types ON id = type_id
GROUP BY window_start, type_id
HAVING late_count > 0
