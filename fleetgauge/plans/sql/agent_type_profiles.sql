SELECT id AS type_id, type_name,
       count(*) OVER (PARTITION BY type_name) AS ids_with_name,
       count(event_ts) AS request_count,
       min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
       min(tool_calls_count) AS min_tool_calls, max(tool_calls_count) AS max_tool_calls,
       max(event_ts) AS last_event_ts
FROM agent_types LEFT JOIN valid_requests ON id = type_id
GROUP BY id, type_name
