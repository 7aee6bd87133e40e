-- Means more than 400 windows back weigh less than 1e-38.
WITH series AS (
    SELECT *, list(mean_latency_ms) OVER (
               PARTITION BY type_id ORDER BY window_start ROWS 400 PRECEDING) AS means
    FROM minute_means
)
SELECT window_start, type_id, mean_latency_ms,
       list_reduce(means, lambda smoothed, mean: 0.2 * mean + 0.8 * smoothed) AS smoothed_ms
FROM series
