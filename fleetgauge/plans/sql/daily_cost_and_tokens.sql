SELECT event_date, type_id, count(*) AS request_count,
       count(*) FILTER (cost_milli IS NULL) AS unpriced_count,
       coalesce(sum(cost_milli), 0)::BIGINT AS total_cost_milli,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens,
       (sum(total_cost_milli) OVER (PARTITION BY type_id ORDER BY event_date))::BIGINT
           AS running_cost_milli
FROM requests
GROUP BY event_date, type_id
