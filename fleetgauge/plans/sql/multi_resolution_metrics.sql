WITH sized AS (
    SELECT * EXCLUDE (window_start), unnest([5, 60, 1440]) AS window_minutes FROM requests
), placed AS (
    SELECT *, time_bucket(to_minutes(window_minutes), event_ts) AS window_start FROM sized
)
SELECT window_minutes, window_start, type_id,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM placed
GROUP BY window_minutes, window_start, ROLLUP (type_id)
