SELECT * EXCLUDE (event_count)
FROM event_minutes
WHERE window_start + INTERVAL 150 SECOND <= (SELECT max(event_ts) FROM valid_events)
