SELECT partition_no, offset_no, type_id,
       count(*) OVER payload AS copies,
       broker_ts AS first_broker_ts,
       max(broker_ts) OVER payload AS last_broker_ts
FROM well_formed
WINDOW payload AS (PARTITION BY msg_value)
QUALIFY copies > 1 AND row_number() OVER (payload ORDER BY broker_ts, partition_no, offset_no) = 1
