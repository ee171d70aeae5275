SELECT query_id, row_number() OVER (ORDER BY total_elapsed_time DESC, query_id) AS slow_rank, start_time, user_name,
       warehouse_name, total_elapsed_time,
       CASE WHEN total_elapsed_time > 600000 THEN 'CRITICAL' WHEN total_elapsed_time > 300000 THEN 'HIGH'
            WHEN total_elapsed_time > 120000 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       CASE WHEN queued_overload_time > 0.2 * execution_time THEN 'QUEUE'
            WHEN compilation_time > 0.3 * execution_time THEN 'COMPILATION' ELSE 'EXECUTION' END AS bottleneck,
       left(query_text, 500) AS query_preview
FROM query_history
WHERE execution_status = 'SUCCESS' AND total_elapsed_time > 60000
QUALIFY slow_rank <= 100
