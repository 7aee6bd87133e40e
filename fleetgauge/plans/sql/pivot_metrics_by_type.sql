WITH cells AS (
    SELECT time_label, type_name, recency,
           unnest(['avg_latency_ms', 'median_tool_calls_count']) AS metric,
           unnest([avg_latency_ms, median_tool_calls_count]) AS cell
    FROM records
    WHERE type_name IN ('Ticket router', 'Invoice checker', 'Contract reader', 'Lease drafter v2.1')
)
SELECT time_label, metric,
       arg_min(cell, recency) FILTER (type_name = 'Ticket router') AS ticket_router,
       arg_min(cell, recency) FILTER (type_name = 'Invoice checker') AS invoice_checker,
       arg_min(cell, recency) FILTER (type_name = 'Contract reader') AS contract_reader,
       arg_min(cell, recency) FILTER (type_name = 'Lease drafter v2.1') AS lease_drafter
FROM cells
GROUP BY ALL
