SELECT *,
       time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date
FROM agent_requests
WHERE event_ts IS NOT NULL AND tool_calls_count IS NOT NULL AND type_id > 0 AND latency_ms > 0
