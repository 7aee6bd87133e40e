WITH minutes AS (
    SELECT window_start,
           (SELECT min(received_ts) FROM valid_requests AS closer
            WHERE closer.event_ts >= active.window_start + INTERVAL 150 SECOND) AS closed_ts
    FROM (SELECT DISTINCT window_start FROM valid_requests) AS active
)
SELECT window_start, count(*) AS event_count, closed_ts,
       (epoch_us(closed_ts) - epoch_us(window_start) - 60000000) / 1e6 AS wait_seconds,
       count(*) FILTER (received_ts > closed_ts) AS late_count
FROM valid_requests JOIN minutes USING (window_start)
GROUP BY ALL
