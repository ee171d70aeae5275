-- reads: model_executions, data_test_runs
SELECT start_time::DATE AS report_date, count(status) AS builds, count(*) FILTER (status = 'FAIL') AS failed_builds,
       count(test_type) AS tests, count(*) FILTER (has_failed) AS failed_tests,
       100 * count(*) FILTER (has_passed) / nullif(tests, 0) AS test_pass_rate_pct,
       CASE WHEN failed_builds > 3 OR test_pass_rate_pct < 80 THEN 'NEEDS_ATTENTION'
            WHEN failed_builds > 1 OR test_pass_rate_pct < 90 THEN 'WARNING'
            WHEN failed_builds > 0 OR test_pass_rate_pct < 95 THEN 'GOOD' ELSE 'EXCELLENT' END AS day_health
FROM (FROM model_executions UNION ALL BY NAME FROM data_test_runs)
GROUP BY 1
