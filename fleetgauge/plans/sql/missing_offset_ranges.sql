SELECT partition_no,
       lag(offset_no) OVER in_order + 1 AS first_missing,
       offset_no - 1 AS last_missing,
       lag(broker_ts) OVER in_order AS before_ts,
       broker_ts AS after_ts
FROM event_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY first_missing <= last_missing
