WITH hours AS (
    SELECT hour_start, type_id, count(*) AS request_count,
           count(*) FILTER (latency_ms > 12000) AS slow_count
    FROM requests
    GROUP BY ALL
)
SELECT this.*,
       this.slow_count / this.request_count / 0.05 AS hour_burn,
       sum(past.slow_count) / sum(past.request_count) / 0.05 AS day_burn
FROM hours AS this JOIN hours AS past USING (type_id)
WHERE past.hour_start BETWEEN this.hour_start - INTERVAL 23 HOUR AND this.hour_start
GROUP BY ALL
