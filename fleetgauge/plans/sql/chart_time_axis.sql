SELECT time_label, (row_number() OVER (ORDER BY time_label))::INTEGER AS sort_no,
       count(*) AS record_count, count(DISTINCT type_name) AS type_count
FROM records
GROUP BY time_label
