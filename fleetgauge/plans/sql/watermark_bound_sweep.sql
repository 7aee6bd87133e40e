WITH bounds AS (
    SELECT unnest([0, 3, 20, 60, 90, 300, 1800]) AS bound_seconds
)
SELECT bound_seconds,
       count(type_id) AS late_count,
       count(type_id) / (SELECT nullif(count(*), 0) FROM valid_requests) AS late_share,
       count(DISTINCT (type_id, window_start)) FILTER (type_id IS NOT NULL) AS affected_windows
FROM bounds
LEFT JOIN judged_requests
  ON epoch_us(newest_before) - epoch_us(window_start) >= (60 + bound_seconds::BIGINT) * 1000000
GROUP BY bound_seconds
