-- reads: finalized_runs
SELECT run_started_at::DATE AS run_date, count(*) AS total_runs, count(*) FILTER (run_status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (run_status IN ('FAILED', 'ERROR')) AS failed_runs, sum(models_run)::BIGINT AS models_run,
       sum(models_failed)::BIGINT AS models_failed, avg(duration_seconds) AS avg_duration_seconds
FROM finalized_runs GROUP BY 1
