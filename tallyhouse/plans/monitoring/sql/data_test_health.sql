-- reads: data_test_runs
WITH days AS (
    SELECT test_type, start_time::DATE AS test_date, count(*) AS total_tests, count(*) FILTER (has_passed) AS passed,
           count(*) FILTER (has_failed) AS failed, count(*) FILTER (has_errored) AS errored,
           100 * passed / total_tests AS pass_rate_pct
    FROM data_test_runs GROUP BY 1, 2
)
SELECT *, CASE WHEN failure_days >= 7 THEN 'CRITICAL' WHEN failure_days >= 4 THEN 'HIGH'
               WHEN failure_days >= 2 THEN 'MEDIUM' END AS severity
FROM (
    SELECT *, avg(pass_rate_pct) OVER (PARTITION BY test_type ORDER BY test_date ROWS 6 PRECEDING) AS pass_rate_7day_avg,
           (SELECT count(*) FROM days e WHERE e.test_type = d.test_type AND e.failed > 0
                                          AND e.test_date BETWEEN d.test_date - 14 AND d.test_date) AS failure_days
    FROM days d
)
