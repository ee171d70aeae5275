-- reads: model_executions
WITH days AS (
    SELECT start_time::DATE AS execution_date, count(DISTINCT model_name) AS models_run,
           count(*) FILTER (status = 'SUCCESS') AS successful_builds, count(*) FILTER (status = 'FAIL') AS failed_builds,
           100 * successful_builds / count(*) AS success_rate_pct, sum(runtime_seconds) / 60 AS total_minutes,
           avg(runtime_seconds) AS avg_seconds, max(runtime_seconds) AS max_seconds,
           sum(rows_affected)::BIGINT AS total_rows
    FROM model_executions GROUP BY 1
)
SELECT d.*, 100 * (d.total_minutes - w.total_minutes) / nullif(w.total_minutes, 0) AS minutes_change_pct,
       100 * (d.failed_builds - w.failed_builds) / nullif(w.failed_builds, 0) AS failures_change_pct
FROM days d LEFT JOIN days w ON w.execution_date = d.execution_date - 7
