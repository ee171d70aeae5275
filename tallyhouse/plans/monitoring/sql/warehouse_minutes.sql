SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, minute(start_time) AS minute, count(*) AS started,
       avg(queued_overload_time) / 1000 AS queue_seconds
FROM query_history
WHERE warehouse_name IS NOT NULL AND start_time::DATE IN ('2025-06-25', '2025-06-26')
GROUP BY 1, 2, 3
