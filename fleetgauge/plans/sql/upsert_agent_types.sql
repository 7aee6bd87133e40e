SELECT id, new_name AS type_name,
       CASE WHEN old_name IS NULL THEN 'inserted'
            WHEN old_name <> new_name THEN 'renamed'
            ELSE 'unchanged' END AS status
FROM upserted_types
