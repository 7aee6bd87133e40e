WITH fields AS (
    SELECT *, strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time
    FROM agent_requests
)
SELECT type_id::VARCHAR AS msg_key,
       printf('{"type_id": %s, "event_time": %s, "latency_ms": %s, "tool_calls_count": %s}',
              coalesce(type_id::VARCHAR, 'null'), coalesce('"' || event_time || '"', 'null'),
              coalesce(latency_ms::VARCHAR, 'null'), coalesce(tool_calls_count::VARCHAR, 'null')
       ) AS msg_value,
       event_time, latency_ms, tool_calls_count
FROM fields
