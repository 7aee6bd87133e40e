WITH entries AS (
    SELECT id AS type_id, NULL::TIMESTAMPTZ AS valid_from, type_name FROM agent_types
    UNION ALL
    SELECT type_id, applied_ts, type_name FROM accepted_updates
), changes AS (
    SELECT * FROM entries
    QUALIFY type_name IS DISTINCT FROM
            lag(type_name) OVER (PARTITION BY type_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT type_id, (row_number() OVER in_time)::INTEGER AS version_no, type_name,
           valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY type_id ORDER BY valid_from NULLS FIRST)
)
SELECT periods.*, count(event_ts) AS request_count
FROM periods
LEFT JOIN valid_requests AS request
  ON request.type_id = periods.type_id
 AND event_ts >= coalesce(valid_from, '-infinity') AND event_ts < coalesce(valid_to, 'infinity')
GROUP BY ALL
