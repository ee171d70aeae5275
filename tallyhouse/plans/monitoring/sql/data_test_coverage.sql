-- reads: model_executions, data_test_runs
SELECT model_name, count(query_id) AS test_count, count(*) FILTER (has_passed) AS passed_tests,
       count(*) FILTER (has_failed) AS failed_tests, max(start_time) AS last_test_run,
       CASE WHEN test_count = 0 THEN 'NO_TESTS' WHEN test_count = 1 THEN 'LOW' WHEN test_count <= 4 THEN 'MODERATE'
            ELSE 'GOOD' END AS coverage_status,
       CASE WHEN failed_tests > 0 THEN 'FAILING' WHEN test_count > 0 THEN 'PASSING' END AS test_health
FROM (SELECT DISTINCT model_name FROM model_executions WHERE status = 'SUCCESS' AND model_name IS NOT NULL)
LEFT JOIN data_test_runs ON contains(tested_table, model_name)
GROUP BY 1
