-- The event messages whose four fields can all be read.
WITH typed AS (
    SELECT partition_no, offset_no, key,
           TRY_CAST(trunc(CASE
               WHEN type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
               WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(text AS DOUBLE)
               WHEN type = 'VARCHAR' AND regexp_full_match(text, ' *[+-]?[0-9]+ *')
                   THEN TRY_CAST(text AS DOUBLE)
           END) AS INTEGER) AS number,
           CASE WHEN type = 'VARCHAR' AND text NOT LIKE '0000%' AND regexp_full_match(
                    text, '\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\.\d{1,6}[Zz]')
                THEN try_strptime(regexp_replace(upper(text), '(\.\d{3})\d+', '\1'),
                                  '%Y-%m-%dT%H:%M:%S.%fZ') AT TIME ZONE 'UTC'
           END AS instant
    FROM event_members
), fields AS (
    SELECT partition_no, offset_no,
           max(number) FILTER (key = 'type_id')::BIGINT AS type_id,
           max(instant) FILTER (key = 'event_time') AS event_ts,
           max(number) FILTER (key = 'latency_ms') AS latency_ms,
           max(number) FILTER (key = 'tool_calls_count') AS tool_calls_count
    FROM typed
    GROUP BY ALL
)
SELECT *
FROM event_messages JOIN fields USING (partition_no, offset_no)
WHERE type_id IS NOT NULL AND event_ts IS NOT NULL
  AND latency_ms IS NOT NULL AND tool_calls_count IS NOT NULL
