-- reads: model_executions
SELECT hour(start_time) AS hour_of_day, count(*) AS build_count, count(DISTINCT model_name) AS models_run,
       avg(runtime_seconds) AS avg_seconds, sum(runtime_seconds) / 60 AS total_minutes
FROM model_executions WHERE status = 'SUCCESS' GROUP BY 1
