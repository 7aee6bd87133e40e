SELECT partition_no, offset_no, msg_key, msg_value, reason
FROM screened_messages
WHERE reason IS NOT NULL
