-- reads: data_test_runs
SELECT test_type, tested_table, count(*) AS total_failures, count(DISTINCT start_time::DATE) AS failure_days,
       min(start_time)::DATE AS first_failure, max(start_time)::DATE AS last_failure,
       if(failure_days >= 7, 'CRITICAL', if(failure_days >= 4, 'HIGH', 'MEDIUM')) AS severity
FROM data_test_runs
WHERE has_failed AND start_time >= TIMESTAMP '2025-06-12' AND start_time < TIMESTAMP '2025-06-27'
GROUP BY 1, 2
HAVING failure_days > 1
