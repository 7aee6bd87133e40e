WITH points AS (
    SELECT * FROM records
    QUALIFY recency = min(recency) OVER (PARTITION BY type_name, time_label)
), grid AS (
    SELECT type_name, unnest((SELECT list(DISTINCT time_label) FROM points)) AS time_label
    FROM (SELECT DISTINCT type_name FROM points)
)
SELECT type_name,
       list(time_label ORDER BY time_label) AS time_labels,
       list(avg_latency_ms ORDER BY time_label) AS latency_series,
       list(median_tool_calls_count ORDER BY time_label) AS tool_calls_series
FROM grid LEFT JOIN points USING (type_name, time_label)
GROUP BY ALL
