SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, type_id, type_name,
       count(*) AS event_count,
       printf('%.1f', sum(cost_milli) / count(*))::DOUBLE AS avg_cost_milli,
       median(output_tokens::DOUBLE) AS median_output_tokens
FROM agent_requests JOIN agent_types ON id = type_id
WHERE event_ts IS NOT NULL AND output_tokens IS NOT NULL AND cost_milli > 0 AND type_id > 0
GROUP BY ALL
