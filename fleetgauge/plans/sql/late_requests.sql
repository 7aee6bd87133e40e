SELECT type_id, event_ts, received_ts, latency_ms, tool_calls_count,
       newest_before - INTERVAL 90 SECOND AS watermark_ts
FROM judged_requests
WHERE is_late
