-- A minute closes after the disorder bound of 90 seconds and the lag allowance of 360.
SELECT *
FROM event_minutes
WHERE window_start + INTERVAL 510 SECOND <= (SELECT max(event_ts) FROM valid_events)
