SELECT (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_date,
       key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       count(*) AS message_count
FROM event_members
GROUP BY ALL
