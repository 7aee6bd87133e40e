SELECT message.*,
       CASE WHEN type_id IS NULL THEN 'malformed'
            WHEN type_id <= 0 THEN 'invalid_type'
            WHEN latency_ms <= 0 THEN 'invalid_latency'
            WHEN id IS NULL THEN 'unknown_type' END AS reason
FROM event_messages AS message
LEFT JOIN well_formed USING (partition_no, offset_no)
LEFT JOIN agent_types ON id = type_id
