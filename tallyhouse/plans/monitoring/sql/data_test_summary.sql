-- reads: data_test_runs
SELECT test_type, count(*) AS total_tests, count(*) FILTER (has_failed) AS failed, count(*) FILTER (has_errored) AS errored,
       100 * count(*) FILTER (has_passed) / total_tests AS pass_rate_pct, avg(total_elapsed_time) / 1000 AS avg_seconds,
       max(start_time) AS last_run,
       CASE WHEN pass_rate_pct < 90 THEN 'POOR' WHEN pass_rate_pct < 95 THEN 'FAIR' WHEN pass_rate_pct < 100 THEN 'GOOD'
            ELSE 'EXCELLENT' END AS health
FROM data_test_runs GROUP BY 1
