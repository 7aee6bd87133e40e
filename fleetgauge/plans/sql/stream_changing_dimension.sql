WITH named AS (
    SELECT request.*, coalesce(latest.type_name, agent_types.type_name) AS type_name
    FROM valid_requests AS request
    ASOF LEFT JOIN accepted_updates AS latest
      ON latest.type_id = request.type_id AND request.event_ts >= latest.applied_ts
    LEFT JOIN agent_types ON id = request.type_id
)
SELECT window_start, type_id, type_name,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM named
WHERE type_name IS NOT NULL
GROUP BY ALL
