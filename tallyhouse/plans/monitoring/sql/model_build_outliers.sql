-- reads: model_executions
SELECT * EXCLUDE (spread), (runtime_seconds - avg_seconds) / nullif(spread, 0) AS z_score,
       CASE WHEN z_score > 3 THEN 'CRITICAL' WHEN z_score > 2 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM (
    SELECT query_id, model_name, start_time, runtime_seconds, avg(runtime_seconds) OVER model AS avg_seconds,
           stddev_samp(runtime_seconds) OVER model AS spread
    FROM model_executions
    WHERE status = 'SUCCESS' AND model_name IS NOT NULL AND start_time::DATE BETWEEN '2025-06-12' AND '2025-06-26'
    WINDOW model AS (PARTITION BY model_name)
)
WHERE start_time >= TIMESTAMP '2025-06-25' AND runtime_seconds > 1.5 * avg_seconds
