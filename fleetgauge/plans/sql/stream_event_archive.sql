SELECT partition_no, offset_no, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       type_id, type_name, event_ts, latency_ms, tool_calls_count
FROM valid_events JOIN agent_types ON id = type_id
