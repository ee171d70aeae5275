-- reads: error_log
SELECT error_category, count(*) AS error_count, 100 * error_count / (SELECT count(*) FROM error_log) AS share_pct,
       count(DISTINCT user_name) AS affected_users, count(DISTINCT schema_name) AS affected_schemas,
       count(DISTINCT error_time::DATE) AS days_with_errors, max(error_time) AS last_error,
       if(error_count > 100, 'CRITICAL', if(error_count > 50, 'HIGH', if(error_count > 10, 'MEDIUM', 'LOW'))) AS severity
FROM error_log GROUP BY 1
