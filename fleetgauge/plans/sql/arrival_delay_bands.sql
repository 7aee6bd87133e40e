WITH delays AS (
    SELECT type_id, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay,
           CASE WHEN delay < 0 THEN 'ahead'
                WHEN delay <= 3 THEN 'within_3s'
                WHEN delay <= 20 THEN 'within_20s'
                WHEN delay <= 90 THEN 'within_90s'
                ELSE 'over_90s' END AS band
    FROM requests
)
SELECT type_id, band, count(*) AS request_count,
       count(*) / sum(count(*)) OVER (PARTITION BY type_id) AS share,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY type_id, band
