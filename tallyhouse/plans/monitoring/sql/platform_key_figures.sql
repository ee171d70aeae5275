-- reads: model_executions, data_test_runs, ddl_change_log, warehouse_cost_daily
SELECT count(status) AS builds, count(*) FILTER (status = 'FAIL') AS failed_builds, count(test_type) AS tests,
       count(*) FILTER (has_failed) AS failed_tests,
       100 * count(*) FILTER (has_passed) / nullif(tests, 0) AS test_pass_rate_pct,
       count(*) FILTER (execution_status = 'FAIL') AS errors, avg(queued_overload_time) / 1000 AS avg_queue_seconds,
       (SELECT count(*) FROM ddl_change_log WHERE change_time::DATE BETWEEN '2025-06-19' AND '2025-06-26')
           AS schema_changes_7d,
       (SELECT sum(cost_usd) FROM warehouse_cost_daily WHERE usage_date = DATE '2025-06-25') AS yesterday_cost_usd,
       (SELECT sum(cost_usd) FROM warehouse_cost_daily WHERE usage_date BETWEEN '2025-06-01' AND '2025-06-26')
           AS month_to_date_cost_usd
FROM query_history q LEFT JOIN model_executions USING (query_id) LEFT JOIN data_test_runs USING (query_id)
WHERE q.start_time::DATE = DATE '2025-06-26'
