-- reads: model_executions
SELECT start_time::DATE AS run_date, count(*) AS build_count, count(*) FILTER (runtime_seconds > 300) AS violations,
       count(*) FILTER (runtime_seconds > 600) AS critical_violations,
       100 - 100 * violations / build_count AS compliance_pct,
       avg(runtime_seconds / 3 - 100) FILTER (runtime_seconds > 300) AS avg_overage_pct
FROM model_executions WHERE status = 'SUCCESS' GROUP BY 1
