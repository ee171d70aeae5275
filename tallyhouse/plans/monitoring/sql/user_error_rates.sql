SELECT user_name, role_name, count(*) AS total_queries, count(*) FILTER (execution_status = 'FAIL') AS error_count,
       100 * error_count / total_queries AS error_rate_pct,
       max(start_time) FILTER (execution_status = 'FAIL') AS last_error, max(start_time) AS last_activity,
       if(error_count > 100, 'HIGH', if(error_count > 50, 'ELEVATED', if(error_count > 20, 'MODERATE', 'LOW')))
           AS error_level
FROM query_history GROUP BY 1, 2
