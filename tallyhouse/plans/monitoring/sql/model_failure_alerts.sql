-- reads: model_executions
SELECT *, CASE WHEN failures_last_7_days >= 5 THEN 'CRITICAL' WHEN failures_last_7_days >= 3 THEN 'HIGH' ELSE 'MEDIUM'
          END AS severity
FROM (
    SELECT query_id, model_name, schema_name, warehouse_name, start_time AS failure_time,
           count(*) OVER (PARTITION BY model_name) AS failures_last_7_days
    FROM model_executions
    WHERE status = 'FAIL' AND model_name IS NOT NULL AND start_time >= TIMESTAMP '2025-06-19'
)
