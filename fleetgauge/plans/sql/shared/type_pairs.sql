SELECT a.type_id AS type_a, b.type_id AS type_b, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT a.median_ms) > 1 AND count(DISTINCT b.median_ms) > 1
            THEN corr(a.median_ms, b.median_ms) END AS correlation
FROM hourly_medians AS a
JOIN hourly_medians AS b ON a.hour_start = b.hour_start AND a.type_id < b.type_id
GROUP BY ALL
