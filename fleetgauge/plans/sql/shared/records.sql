-- The readable metric messages; recency is 1 for the last to arrive.
WITH members AS (
    SELECT partition_no, offset_no, broker_ts, member.key,
           CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS text,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(member.value AS DOUBLE) END AS number
    FROM metric_messages, json_each(
        CASE WHEN json_valid(msg_value)
              AND regexp_matches(msg_value, '^\s*\{')
              AND NOT regexp_matches(
                  regexp_replace(msg_value, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
             THEN msg_value END) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY partition_no, offset_no, member.key)
), fields AS (
    SELECT partition_no, offset_no, broker_ts,
           max(text) FILTER (key = 'time') AS time_label,
           max(text) FILTER (key = 'type_name') AS type_name,
           max(number) FILTER (key = 'avg_latency_ms') AS avg_latency_ms,
           max(number) FILTER (key = 'median_tool_calls_count') AS median_tool_calls_count
    FROM members
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY broker_ts DESC, partition_no DESC, offset_no DESC) AS recency
FROM fields
WHERE regexp_full_match(time_label, '([01][0-9]|2[0-3]):[0-5][0-9]')
  AND type_name IS NOT NULL AND avg_latency_ms IS NOT NULL AND median_tool_calls_count IS NOT NULL
