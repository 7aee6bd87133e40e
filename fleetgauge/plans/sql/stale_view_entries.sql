WITH entries AS (
    SELECT view_id, 'shown' AS listed_as,
           trim(unnest(string_split(show_list, ',')), ' ') AS type_name
    FROM dashboard_views
    UNION
    SELECT view_id, 'hidden', unnest(hidden_names) FROM dashboard_views
)
SELECT *,
       (SELECT min(type_name) FROM records
        WHERE lower(trim(records.type_name, ' ')) = lower(trim(entries.type_name, ' '))
       ) AS similar_name
FROM entries
WHERE type_name <> '' AND type_name NOT IN (SELECT type_name FROM records)
