WITH neighbours AS (
    SELECT *, lead(mean_latency_ms) OVER in_time AS next_mean,
           (epoch_us(lead(window_start) OVER in_time) - epoch_us(window_start)) // 60000000 AS steps
    FROM minute_means
    WINDOW in_time AS (PARTITION BY type_id ORDER BY window_start)
), bridged AS (
    SELECT *, unnest(range(1, steps)) AS step FROM neighbours WHERE steps <= 11
)
SELECT * FROM minute_means
UNION ALL
SELECT window_start + to_minutes(step), type_id, 0,
       mean_latency_ms + (next_mean - mean_latency_ms) * step / steps
FROM bridged
