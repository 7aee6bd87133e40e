WITH edges AS (
    SELECT type_id, event_ts - to_microseconds(latency_ms::BIGINT * 1000) AS instant, 1 AS step
    FROM requests
    UNION ALL
    SELECT type_id, event_ts, -1 FROM requests
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY type_id ORDER BY instant) AS in_flight FROM edges
)
SELECT time_bucket(INTERVAL 1 HOUR, instant) AS hour_start, type_id,
       count(*) AS started_count,
       max(in_flight)::BIGINT AS peak_in_flight,
       first(instant ORDER BY in_flight DESC, instant) AS peak_ts
FROM levels
WHERE step = 1
GROUP BY ALL
