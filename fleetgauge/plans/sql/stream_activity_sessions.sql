WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER in_time + INTERVAL 60 SECOND, true) AS begins
    FROM requests
    WINDOW in_time AS (PARTITION BY type_id ORDER BY event_ts)
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER so_far AS session_no
    FROM marked
    WINDOW so_far AS (PARTITION BY type_id ORDER BY event_ts, begins DESC ROWS UNBOUNDED PRECEDING)
)
SELECT type_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 60 SECOND AS session_end,
       count(*) AS event_count, sum(latency_ms) / count(*) AS mean_latency_ms,
       sum(tool_calls_count)::BIGINT AS total_tool_calls
FROM numbered
GROUP BY type_id, session_no
HAVING session_end <= (SELECT watermark FROM request_watermark)
