SELECT *, dense_rank() OVER (ORDER BY time_label DESC) AS label_age
FROM records
WHERE recency <= 5000
