-- reads: model_executions
WITH weeks AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, count(DISTINCT model_name) AS models,
           sum(runtime_seconds) / 60 AS minutes, count(*) FILTER (status = 'FAIL') AS failures
    FROM model_executions GROUP BY 1
)
SELECT w.*, 100 * (w.models / nullif(p.models, 0) - 1) AS models_change_pct,
       100 * (w.minutes / nullif(p.minutes, 0) - 1) AS minutes_change_pct,
       100 * (w.failures / nullif(p.failures, 0) - 1) AS failures_change_pct
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
