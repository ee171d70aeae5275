SELECT CASE WHEN error_code LIKE '41001%' THEN 'SYNTAX_ERROR' WHEN error_code LIKE '41002%' THEN 'OBJECT_NOT_FOUND'
            WHEN error_code LIKE '42%' THEN 'ACCESS_DENIED' WHEN error_code LIKE '41003%' THEN 'INVALID_ARGUMENT'
            WHEN contains(folded, 'timeout') THEN 'TIMEOUT' WHEN contains(folded, 'memory') THEN 'RESOURCE_LIMIT'
            WHEN contains(folded, 'duplicate') THEN 'CONSTRAINT_VIOLATION'
            WHEN contains(folded, 'null') THEN 'NULL_CONSTRAINT' ELSE 'OTHER' END AS code_category,
       error_code, left(error_message, 200) AS error_pattern, count(*) AS occurrence_count,
       count(DISTINCT start_time::DATE) AS days_affected, count(DISTINCT user_name) AS users_affected,
       min(start_time) AS first_seen, max(start_time) AS last_seen,
       CASE WHEN count(*) > 50 THEN 'CRITICAL' WHEN count(*) > 20 THEN 'HIGH' WHEN count(*) > 5 THEN 'MEDIUM' ELSE 'LOW'
       END AS priority,
       if(days_affected = 1, 'SPIKE', if(occurrence_count / days_affected > 10, 'FREQUENT', 'RECURRING')) AS pattern_type
FROM (SELECT *, translate(error_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM query_history WHERE execution_status = 'FAIL' AND start_time::DATE BETWEEN '2025-06-19' AND '2025-06-26')
GROUP BY 1, 2, 3
HAVING count(*) > 2
