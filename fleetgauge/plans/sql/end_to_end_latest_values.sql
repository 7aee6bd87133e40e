WITH published AS (
    SELECT * FROM valid_requests WHERE type_id <= 2147483647
), newest AS (
    SELECT window_start, type_id, new_name AS type_name,
           strftime(window_start AT TIME ZONE 'UTC', '%H:%M') AS time_label,
           printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
           median(tool_calls_count::DOUBLE) AS median_tool_calls_count
    FROM published JOIN upserted_types ON id = type_id
    WHERE window_start + INTERVAL 150 SECOND <= (SELECT max(event_ts) FROM published)
    GROUP BY ALL
    ORDER BY window_start DESC, type_id DESC
    LIMIT 5000
), kept AS (
    SELECT * FROM newest QUALIFY dense_rank() OVER (ORDER BY time_label DESC) <= 30
)
SELECT type_name, time_label, avg_latency_ms, median_tool_calls_count
FROM kept
QUALIFY row_number() OVER (PARTITION BY type_name ORDER BY window_start DESC, type_id DESC) = 1
