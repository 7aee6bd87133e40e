SELECT view_id, history.*
FROM dashboard_views
JOIN history
  ON (coalesce(last_n, 30) <= 0 OR label_age <= coalesce(last_n, 30))
 AND (show_list IS NULL
      OR list_contains([trim(entry, ' ') FOR entry IN string_split(show_list, ',')], type_name))
 AND NOT coalesce(list_contains(hidden_names, type_name), false)
