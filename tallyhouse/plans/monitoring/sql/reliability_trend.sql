-- reads: error_trend, data_test_health
SELECT log_date, error_rate_pct,
       CASE sign(error_rate_pct - lag(error_rate_pct) OVER (ORDER BY log_date))
            WHEN 1 THEN 'INCREASING' WHEN -1 THEN 'DECREASING' ELSE 'STABLE' END AS error_direction,
       coalesce(tests, 0) AS total_tests, passed_pct, failed_pct, errored_pct, usual AS pass_rate_7day_avg,
       CASE WHEN round(passed_pct - usual, 9) > 2 THEN 'IMPROVING' WHEN round(passed_pct - usual, 9) < -2 THEN 'DECLINING'
            WHEN tests > 0 THEN 'STABLE' END AS test_direction,
       CASE WHEN passed_pct < 90 THEN 'BELOW_STANDARD' WHEN passed_pct < 95 THEN 'ACCEPTABLE'
            WHEN passed_pct < 98 THEN 'GOOD' WHEN tests > 0 THEN 'EXCELLENT' END AS quality_gate
FROM error_trend LEFT JOIN (
    SELECT test_date, sum(total_tests) AS tests, 100 * sum(passed) / tests AS passed_pct,
           100 * sum(failed) / tests AS failed_pct, 100 * sum(errored) / tests AS errored_pct,
           avg(100 * sum(passed) / sum(total_tests)) OVER (ORDER BY test_date ROWS 6 PRECEDING) AS usual
    FROM data_test_health GROUP BY 1
) ON test_date = log_date
WHERE total_queries > 0
