SELECT hour_start,
       (row_number() OVER (
           PARTITION BY hour_start ORDER BY sum(latency_ms) / count(*) DESC, type_id
       ))::INTEGER AS rank_no,
       type_id, type_name, count(*) AS request_count, sum(latency_ms) / count(*) AS mean_latency_ms,
       sum(sum(latency_ms)) OVER (PARTITION BY hour_start)
           / sum(count(*)) OVER (PARTITION BY hour_start) AS fleet_mean_ms
FROM requests
GROUP BY hour_start, type_id, type_name
QUALIFY rank_no <= 5
