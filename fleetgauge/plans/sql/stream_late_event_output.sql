SELECT partition_no, offset_no, type_id, event_ts, latency_ms, tool_calls_count,
       max(event_ts) OVER earlier - INTERVAL 90 SECOND AS watermark_ts
FROM valid_events
WINDOW earlier AS (
    ORDER BY broker_ts, partition_no, offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY watermark_ts >= window_start + INTERVAL 1 MINUTE
