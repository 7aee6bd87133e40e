-- Of the acceptable updates of one id and instant, only the last counts.
SELECT type_id, applied_ts, arg_max(type_name, update_id) AS type_name
FROM agent_type_updates
WHERE type_id IS NOT NULL AND length(type_name) <= 100
GROUP BY ALL
