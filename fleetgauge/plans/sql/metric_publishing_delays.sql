WITH delays AS (
    SELECT window_start,
           (epoch_us(broker_ts) - epoch_us(window_start)) / 1e6 - 60 AS delay,
           recency = max(recency) OVER (PARTITION BY window_start, type_name) AS is_first
    FROM dated_records
)
SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
       count(*) FILTER (is_first) AS window_count,
       count(*) FILTER (NOT is_first) AS repeat_count,
       avg(delay) FILTER (is_first) AS mean_delay_seconds,
       max(delay) FILTER (is_first) AS max_delay_seconds,
       max(delay) AS settled_after_seconds
FROM delays
GROUP BY ALL
