SELECT hour_start, type_id, median(latency_ms::DOUBLE) AS median_ms
FROM requests
GROUP BY ALL
