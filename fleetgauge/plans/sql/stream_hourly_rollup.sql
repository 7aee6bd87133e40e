WITH minutes AS (
    SELECT hour_start, window_start, type_id, count(*) AS n, sum(latency_ms) AS total
    FROM requests
    WHERE hour_start + INTERVAL 1 HOUR <= (SELECT watermark FROM request_watermark)
    GROUP BY ALL
)
SELECT hour_start, type_id, sum(n)::BIGINT AS event_count, sum(total) / sum(n) AS mean_latency_ms,
       count(*)::INTEGER AS active_minutes, max(n) AS peak_minute_count,
       max(total / n) AS worst_minute_ms
FROM minutes
GROUP BY ALL
