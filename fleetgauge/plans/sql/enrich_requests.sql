SELECT type_id, type_name, event_ts, latency_ms, tool_calls_count
FROM valid_requests LEFT JOIN agent_types ON id = type_id
