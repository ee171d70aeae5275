SELECT login_time::DATE AS login_date, user_name, count(*) AS login_count,
       count(*) FILTER (NOT is_success) AS failed_logins, 100 * failed_logins / login_count AS failure_rate_pct,
       count(DISTINCT client_address) AS addresses,
       if(failed_logins > 5, 'HIGH_FAILURES', if(failed_logins > 0, 'HAS_FAILURES', 'ALL_SUCCESSFUL')) AS login_status
FROM (SELECT DISTINCT * FROM login_history) GROUP BY 1, 2
