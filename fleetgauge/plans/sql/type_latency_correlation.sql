SELECT *
FROM type_pairs
WHERE shared_hours >= 6
