WITH valid_pairs AS (
    SELECT *
    FROM agent_requests
    WHERE event_ts IS NOT NULL AND output_tokens IS NOT NULL AND cost_milli > 0
      AND type_id BETWEEN 1 AND 2147483647
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, type_id, type_name,
       printf('%.1f', sum(cost_milli) / count(*))::DOUBLE AS avg_cost_milli,
       median(output_tokens::DOUBLE) AS median_output_tokens
FROM valid_pairs JOIN agent_types ON id = type_id
WHERE window_start + INTERVAL 150 SECOND <= (SELECT max(event_ts) FROM valid_pairs)
GROUP BY ALL
