SELECT window_start, type_id, type_name,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count,
       CASE WHEN max(received_ts) < TIMESTAMPTZ '2025-10-26 00:00:00+00' THEN 'kept'
            WHEN min(received_ts) >= TIMESTAMPTZ '2025-10-26 00:00:00+00' THEN 'inserted'
            ELSE 'corrected' END AS status
FROM requests
GROUP BY ALL
