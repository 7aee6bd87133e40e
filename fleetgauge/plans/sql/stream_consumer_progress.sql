SELECT 'fleet-monitor' AS consumer_group, now.delivery_no, partition_no,
       count(*) FILTER (message.delivery_no = now.delivery_no) AS message_count,
       count(*) AS consumed_count,
       max(offset_no) + 1 AS next_offset,
       max(epoch_us(delivered_ts) - epoch_us(broker_ts))
           FILTER (message.delivery_no = now.delivery_no) / 1e6 AS lag_seconds
FROM (SELECT DISTINCT delivery_no FROM event_deliveries) AS now
JOIN event_deliveries AS message ON message.delivery_no <= now.delivery_no
GROUP BY ALL
