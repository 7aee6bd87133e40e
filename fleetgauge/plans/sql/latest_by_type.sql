-- English uses the root collation unchanged.
SELECT type_name,
       (row_number() OVER (ORDER BY icu_sort_key(type_name, 'en'), type_name))::INTEGER AS sort_no,
       arg_min(time_label, recency) AS time_label,
       arg_min(avg_latency_ms, recency) AS avg_latency_ms,
       arg_min(median_tool_calls_count, recency) AS median_tool_calls_count
FROM records
GROUP BY type_name
