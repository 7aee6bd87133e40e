SELECT partition_no, offset_no, time_label, type_name, avg_latency_ms, median_tool_calls_count
FROM records
QUALIFY dense_rank() OVER (ORDER BY time_label DESC) <= 15
    AND type_name IN ('Ticket router', 'Invoice checker', 'Shift matcher', 'Parcel tracer')
    AND type_name <> 'Parcel tracer'
