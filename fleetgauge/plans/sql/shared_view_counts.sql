SELECT view_id,
       (SELECT count(*) FROM history) AS total_records,
       count(recency) AS shown_records,
       count(DISTINCT type_name) AS shown_types,
       count(DISTINCT time_label) AS shown_labels
FROM dashboard_views LEFT JOIN view_records USING (view_id)
GROUP BY view_id
