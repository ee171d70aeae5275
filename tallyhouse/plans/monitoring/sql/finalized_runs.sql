-- reads: model_log_entries
SELECT r.run_id, project_name, run_started_at,
       CASE WHEN run_ended_at IS NULL THEN 'RUNNING' WHEN bool_or(status = 'FAIL') THEN 'FAILED'
            WHEN bool_or(status = 'ERROR') THEN 'ERROR' ELSE 'SUCCESS' END AS run_status,
       count(e.run_id) AS models_run, count(*) FILTER (status = 'SUCCESS') AS models_success,
       count(*) FILTER (status IN ('FAIL', 'ERROR')) AS models_failed,
       count(*) FILTER (status = 'SKIPPED') AS models_skipped,
       date_diff('second', date_trunc('second', run_started_at), date_trunc('second', run_ended_at)) AS duration_seconds
FROM build_runs r
LEFT JOIN (SELECT DISTINCT run_id, model_name, status FROM model_log_entries) e ON e.run_id = r.run_id
GROUP BY r.run_id, project_name, run_started_at, run_ended_at
