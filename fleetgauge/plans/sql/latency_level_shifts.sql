SELECT split.type_id, split.hour_start AS shift_hour,
       avg(other.median_ms) FILTER (other.hour_start < split.hour_start) AS before_ms,
       avg(other.median_ms) FILTER (other.hour_start >= split.hour_start) AS after_ms
FROM hourly_medians AS split JOIN hourly_medians AS other USING (type_id)
GROUP BY split.type_id, split.hour_start
HAVING count(*) FILTER (other.hour_start < split.hour_start) BETWEEN 6 AND count(*) - 6
QUALIFY 1 = row_number() OVER (
    PARTITION BY split.type_id
    ORDER BY regr_sxx(0, other.median_ms) FILTER (other.hour_start < split.hour_start)
           + regr_sxx(0, other.median_ms) FILTER (other.hour_start >= split.hour_start),
             split.hour_start)
