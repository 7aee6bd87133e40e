WITH final AS (
    SELECT type_id AS id, arg_max(type_name, applied_ts) AS type_name
    FROM accepted_updates
    GROUP BY ALL
)
SELECT id, agent_types.type_name AS old_name,
       coalesce(final.type_name, agent_types.type_name) AS new_name
FROM agent_types FULL JOIN final USING (id)
