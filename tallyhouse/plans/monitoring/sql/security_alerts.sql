SELECT 'DESTRUCTIVE_OPERATION' AS alert_type, user_name AS entity, start_time AS observed_at, query_id AS record_id,
       1 AS metric_value, if(query_type LIKE 'DROP%', 'CRITICAL', 'HIGH') AS severity
FROM query_history
WHERE start_time::DATE BETWEEN '2025-06-19' AND '2025-06-26'
  AND (query_type LIKE 'DROP%' OR query_type IN ('DELETE', 'TRUNCATE_TABLE'))
UNION ALL
SELECT 'OFF_HOURS_ACCESS', user_name, max(start_time), NULL, count(*), 'MEDIUM'
FROM query_history WHERE start_time::DATE = '2025-06-26' AND (hour(start_time) < 6 OR hour(start_time) = 23)
GROUP BY 2 HAVING count(*) > 5
UNION ALL
SELECT 'MULTIPLE_FAILED_LOGINS', user_name, max(login_time), NULL, count(DISTINCT login_id) AS failures,
       if(failures > 10, 'CRITICAL', if(failures > 5, 'HIGH', 'MEDIUM'))
FROM login_history WHERE login_time::DATE = '2025-06-26' AND NOT is_success
GROUP BY 2 HAVING failures > 3
