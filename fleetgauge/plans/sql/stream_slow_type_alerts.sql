WITH slow AS (
    SELECT type_id, window_start,
           window_start - to_minutes(row_number() OVER in_time) AS run
    FROM minute_means
    WHERE mean_latency_ms > 12000
      AND window_start + INTERVAL 1 MINUTE <= (SELECT watermark FROM request_watermark)
    WINDOW in_time AS (PARTITION BY type_id ORDER BY window_start)
), alerts AS (
    SELECT type_id, min(window_start) AS slow_since, slow_since + INTERVAL 3 MINUTE AS alert_ts
    FROM slow
    GROUP BY type_id, run
    HAVING count(*) >= 3
)
SELECT alerts.*, type_name, count(*) AS event_count, sum(latency_ms) / count(*) AS mean_latency_ms
FROM alerts JOIN requests USING (type_id)
WHERE event_ts >= slow_since AND event_ts < alert_ts
GROUP BY ALL
