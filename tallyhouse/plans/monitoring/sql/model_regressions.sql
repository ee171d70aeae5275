-- reads: model_executions
SELECT *, 100 * (recent_seconds - baseline_seconds) / nullif(baseline_seconds, 0) AS percent_slower,
       CASE WHEN recent_seconds - baseline_seconds > 3 * baseline_stddev THEN 'CRITICAL'
            WHEN recent_seconds - baseline_seconds > 2 * baseline_stddev THEN 'HIGH'
            WHEN recent_seconds - baseline_seconds > baseline_stddev THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM (
    SELECT model_name, avg(runtime_seconds) AS baseline_seconds, stddev_samp(runtime_seconds) AS baseline_stddev
    FROM model_executions
    WHERE status = 'SUCCESS' AND start_time BETWEEN TIMESTAMP '2025-06-12' AND TIMESTAMP '2025-06-19' GROUP BY 1
) JOIN (
    SELECT model_name, avg(runtime_seconds) AS recent_seconds, count(*) AS recent_runs
    FROM model_executions WHERE status = 'SUCCESS' AND start_time >= TIMESTAMP '2025-06-25' GROUP BY 1
) USING (model_name)
WHERE recent_seconds > 1.2 * baseline_seconds
