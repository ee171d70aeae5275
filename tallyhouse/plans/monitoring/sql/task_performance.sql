-- reads: finalized_runs
SELECT task_name, count(*) AS total_runs, count(*) FILTER (run_status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (run_status IN ('FAILED', 'ERROR')) AS failed_runs,
       100 * successful_runs / total_runs AS success_rate_pct, avg(took) AS avg_seconds, max(took) AS max_seconds,
       stddev_samp(took) AS stddev_seconds, avg(waited) AS avg_lag_seconds,
       CASE WHEN failed_runs > 5 THEN 'UNHEALTHY' WHEN failed_runs > 0 THEN 'DEGRADED' ELSE 'HEALTHY' END AS health_status,
       last(after_task ORDER BY run_started_at, run_id) AS predecessor_task,
       if(predecessor_task IS NULL, 'ROOT', 'CHILD') AS task_type
FROM (
    SELECT r.*, run_status, epoch_us(run_ended_at) // 1000000 - epoch_us(scheduled_time) // 1000000 AS took,
           epoch_us(r.run_started_at) // 1000000 - epoch_us(scheduled_time) // 1000000 AS waited
    FROM build_runs r JOIN finalized_runs USING (run_id)
)
WHERE task_name IS NOT NULL
GROUP BY 1
