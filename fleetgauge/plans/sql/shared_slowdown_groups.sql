WITH RECURSIVE links AS (
    SELECT unnest([type_a, type_b]) AS here, unnest([type_b, type_a]) AS there
    FROM type_pairs
    WHERE shared_hours >= 24 AND correlation >= 0.7
), reachable AS (
    SELECT type_id, type_id AS other FROM hourly_medians
    UNION
    SELECT type_id, there FROM reachable JOIN links ON here = other
)
SELECT type_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY ALL
