WITH top_keys AS (
    SELECT partition_no, msg_key AS top_key
    FROM event_messages
    WHERE msg_key IS NOT NULL
    GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_no,
       count(*) AS message_count,
       count(*) / (SELECT count(*) FROM event_messages) AS share,
       max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (message.msg_key IS NULL) AS null_keys,
       count(*) FILTER (message.msg_key <> type_id::VARCHAR) AS wrong_keys,
       top_key
FROM event_messages AS message
LEFT JOIN well_formed USING (partition_no, offset_no)
LEFT JOIN top_keys USING (partition_no)
GROUP BY partition_no, top_key
