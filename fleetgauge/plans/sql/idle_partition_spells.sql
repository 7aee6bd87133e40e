WITH gaps AS (
    SELECT partition_no,
           epoch_us(broker_ts) - lag(epoch_us(broker_ts)) OVER (
               PARTITION BY partition_no ORDER BY broker_ts, offset_no) AS gap
    FROM event_messages
)
SELECT partition_no,
       count(*) FILTER (gap > 5000000) AS idle_spells,
       coalesce(sum(gap - 5000000) FILTER (gap > 5000000), 0) / 1e6 AS idle_seconds,
       max(gap) / 1e6 AS longest_gap_seconds
FROM gaps
GROUP BY ALL
