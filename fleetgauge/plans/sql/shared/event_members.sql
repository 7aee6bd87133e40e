-- The top-level members of the event messages that are exactly one strict JSON object.
-- DuckDB also reads NaN, Infinity and trailing commas, so these are looked for outside the strings.
SELECT partition_no, offset_no, broker_ts, member.key, member.type, member.value ->> '$' AS text
FROM event_messages, json_each(
    CASE WHEN json_valid(msg_value)
          AND regexp_matches(msg_value, '^\s*\{')
          AND NOT regexp_matches(
              regexp_replace(msg_value, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
         THEN msg_value END) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY partition_no, offset_no, member.key)
