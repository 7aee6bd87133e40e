SELECT type_id, count(*) AS event_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT window_start) AS lost_windows
FROM valid_events
WHERE type_id NOT IN (SELECT id FROM agent_types)
GROUP BY ALL
