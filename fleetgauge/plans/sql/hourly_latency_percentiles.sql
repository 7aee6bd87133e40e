SELECT hour_start, type_id, count(*) AS request_count,
       quantile_cont(latency_ms::DOUBLE, 0.5) AS p50_ms,
       quantile_cont(latency_ms::DOUBLE, 0.95) AS p95_ms,
       quantile_cont(latency_ms::DOUBLE, 0.99) AS p99_ms,
       max(latency_ms) AS max_ms
FROM requests
GROUP BY ALL
