WITH sums AS (
    SELECT type_id, count(*) AS n, sum(tool_calls_count) AS x, sum(latency_ms) AS y,
           sum(tool_calls_count::HUGEINT * tool_calls_count) AS xx,
           sum(tool_calls_count::HUGEINT * latency_ms) AS xy
    FROM requests
    GROUP BY ALL
)
SELECT type_id, n AS request_count,
       (n * xy - x * y) / nullif(n * xx - x * x, 0) AS ms_per_call,
       (y * xx - x * xy) / nullif(n * xx - x * x, 0) AS base_ms
FROM sums
