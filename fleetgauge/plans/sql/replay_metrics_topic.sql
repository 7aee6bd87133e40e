SELECT * EXCLUDE (recency)
FROM records
