SELECT DISTINCT *,
       CASE WHEN type_id IS NULL THEN 'null_id'
            WHEN type_name IS NULL THEN 'null_name'
            WHEN length(type_name) > 100 THEN 'name_too_long' END AS reason
FROM agent_type_updates
WHERE reason IS NOT NULL
