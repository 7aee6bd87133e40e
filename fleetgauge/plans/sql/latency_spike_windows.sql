SELECT *, median(mean_latency_ms) OVER past AS baseline_ms
FROM minute_means
WINDOW past AS (
    PARTITION BY type_id ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past >= 10 AND mean_latency_ms > 3 * baseline_ms
