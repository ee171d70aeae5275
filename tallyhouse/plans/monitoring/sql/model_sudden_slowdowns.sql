-- reads: model_executions
SELECT * EXCLUDE (spread), 100 * (recent_seconds / nullif(baseline_seconds, 0) - 1) AS percent_slower,
       CASE WHEN percent_slower > 50 THEN if(recent_seconds > 300, 'CRITICAL', if(percent_slower > 100, 'HIGH', 'MEDIUM'))
            ELSE 'LOW' END AS severity
FROM (
    SELECT model_name, avg(runtime_seconds) AS baseline_seconds, stddev_samp(runtime_seconds) AS spread
    FROM model_executions
    WHERE status = 'SUCCESS' AND start_time BETWEEN TIMESTAMP '2025-06-12' AND TIMESTAMP '2025-06-19'
    GROUP BY 1 HAVING count(*) > 1
) JOIN (
    SELECT model_name, avg(runtime_seconds) AS recent_seconds, count(*) AS recent_runs
    FROM model_executions
    WHERE status = 'SUCCESS' AND start_time >= TIMESTAMP '2025-06-26 19:00:00' AND start_time < TIMESTAMP '2025-06-27'
    GROUP BY 1
) USING (model_name)
WHERE recent_seconds > least(300, baseline_seconds + 2 * spread)
