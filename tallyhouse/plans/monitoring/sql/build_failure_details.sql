-- reads: model_executions, error_log
SELECT query_id, model_name, error_time, error_code, error_category, affected_object,
       CASE WHEN error_time >= TIMESTAMP '2025-06-26 22:00:00' THEN 'CRITICAL'
            WHEN error_time >= TIMESTAMP '2025-06-26 17:00:00' THEN 'HIGH'
            WHEN error_time >= TIMESTAMP '2025-06-25 23:00:00' THEN 'MEDIUM' ELSE 'LOW' END AS urgency
FROM model_executions JOIN error_log USING (query_id)
WHERE error_time < TIMESTAMP '2025-06-27'
