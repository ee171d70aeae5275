-- reads: warehouse_cost_daily, model_regressions, warehouse_load_hourly, ddl_change_log, data_test_coverage
-- reads: integrity_issue_list
SELECT (SELECT sum(cost_usd) FROM warehouse_cost_daily WHERE usage_date = '2025-06-25') AS yesterday_cost_usd,
       (SELECT sum(cost_usd) FROM warehouse_cost_daily WHERE usage_date BETWEEN '2025-06-01' AND '2025-06-26') AS mtd_cost_usd,
       (SELECT count(*) FROM model_regressions WHERE severity IN ('CRITICAL', 'HIGH')) AS urgent_regressions,
       (SELECT avg(avg_queue_seconds) FROM warehouse_load_hourly WHERE hour_start::DATE = '2025-06-26')
           AS avg_queue_seconds_24h,
       (SELECT count(*) FROM ddl_change_log WHERE change_time::DATE BETWEEN '2025-06-19' AND '2025-06-26')
           AS schema_changes_7d,
       (SELECT count(*) FROM data_test_coverage WHERE coverage_status = 'NO_TESTS') AS models_without_tests,
       (SELECT count(*) FROM integrity_issue_list WHERE severity IN ('CRITICAL', 'HIGH')) AS integrity_issues
