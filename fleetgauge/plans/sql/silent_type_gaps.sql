SELECT type_id, window_start + INTERVAL 1 MINUTE AS gap_start,
       lead(window_start) OVER (PARTITION BY type_id ORDER BY window_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS silent_minutes
FROM minute_means
QUALIFY silent_minutes >= 10
