SELECT event_date, type_id,
       (row_number() OVER (
           PARTITION BY event_date, type_id ORDER BY latency_ms DESC, event_ts, tool_calls_count
       ))::INTEGER AS rank_no,
       event_ts, latency_ms, tool_calls_count
FROM requests
QUALIFY rank_no <= 10
