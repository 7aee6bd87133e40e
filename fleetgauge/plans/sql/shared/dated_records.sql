WITH same_day AS (
    SELECT *,
           ((broker_ts AT TIME ZONE 'UTC')::DATE + time_label::TIME) AT TIME ZONE 'UTC' AS instant
    FROM records
)
SELECT *, if(instant <= broker_ts, instant, instant - INTERVAL 24 HOUR) AS window_start
FROM same_day
