SELECT *, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start
FROM well_formed
WHERE type_id > 0 AND latency_ms > 0
