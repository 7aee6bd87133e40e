WITH runs AS (
    SELECT *, broker_ts < TIMESTAMPTZ '2025-10-25 00:00:00+00' AS in_first_run,
           window_start + INTERVAL 150 SECOND AS closing_time
    FROM valid_events
), closed AS (
    SELECT *, CASE WHEN closing_time <= (SELECT max(event_ts) FROM runs WHERE in_first_run) THEN 1
                   WHEN closing_time <= (SELECT max(event_ts) FROM runs) THEN 2 END AS run_no
    FROM runs
)
SELECT window_start, type_id, type_name, run_no,
       count(*) AS event_count,
       printf('%.1f', sum(latency_ms) / count(*))::DOUBLE AS avg_latency_ms,
       median(tool_calls_count::DOUBLE) AS median_tool_calls_count
FROM closed JOIN agent_types ON id = type_id
WHERE run_no = 2 OR (run_no = 1 AND in_first_run)
GROUP BY ALL
