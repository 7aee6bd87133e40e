-- Each valid request with the newest event time that arrived strictly before it.
WITH arrivals AS (
    SELECT received_ts,
           max(max(event_ts)) OVER earlier AS newest_before,
           max(max(least(event_ts, received_ts))) OVER earlier AS newest_capped_before
    FROM valid_requests
    GROUP BY received_ts
    WINDOW earlier AS (ORDER BY received_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(newest_before >= window_start + INTERVAL 150 SECOND, false) AS is_late
FROM valid_requests JOIN arrivals USING (received_ts)
