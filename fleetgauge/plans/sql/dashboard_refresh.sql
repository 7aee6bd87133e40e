WITH shown AS (
    SELECT *, recency = min(recency) OVER (PARTITION BY type_name) AS is_latest
    FROM history
    WHERE label_age <= 30 AND type_name <> 'Invoice checker'
), grid AS (
    SELECT type_name, unnest((SELECT list(DISTINCT time_label) FROM shown)) AS time_label
    FROM (SELECT DISTINCT type_name FROM shown)
)
SELECT type_name, time_label,
       arg_min(avg_latency_ms, recency) AS avg_latency_ms,
       arg_min(median_tool_calls_count, recency) AS median_tool_calls_count,
       coalesce(bool_or(is_latest), false) AS is_latest,
       (SELECT count(*) FROM shown) AS shown_records,
       (SELECT count(*) FROM history) AS total_records
FROM grid LEFT JOIN shown USING (type_name, time_label)
GROUP BY type_name, time_label
