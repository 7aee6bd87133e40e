WITH passing AS (
    SELECT partition_no, offset_no, type_id, new_name AS type_name, event_ts, latency_ms,
           tool_calls_count
    FROM valid_events JOIN upserted_types ON id = type_id
)
SELECT partition_no, offset_no, reason,
       CASE WHEN type_id IS NULL THEN 'still_rejected' ELSE 'recovered' END AS status,
       type_id, type_name, event_ts, latency_ms, tool_calls_count
FROM screened_messages LEFT JOIN passing USING (partition_no, offset_no)
WHERE reason IS NOT NULL
