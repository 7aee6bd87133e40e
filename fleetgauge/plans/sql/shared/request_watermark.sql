SELECT time_bucket(INTERVAL 1 MILLISECOND, max(event_ts)) - INTERVAL 90 SECOND AS watermark
FROM valid_requests
