SELECT partition_no, offset_no, type_id, event_ts, latency_ms, tool_calls_count
FROM well_formed
