SELECT role_name, count(*) AS total_queries, count(DISTINCT user_name) AS unique_users,
       count(DISTINCT start_time::DATE) AS active_days,
       count(DISTINCT (database_name, schema_name)) FILTER (database_name || schema_name IS NOT NULL) AS schemas_accessed,
       max(start_time) AS last_activity,
       CASE WHEN last_activity >= TIMESTAMP '2025-06-25 23:00:00' THEN 'ACTIVE'
            WHEN last_activity >= TIMESTAMP '2025-06-19 23:00:00' THEN 'LOW_ACTIVITY' ELSE 'INACTIVE' END AS activity_status,
       if(contains(role_name, 'ADMIN'), 'ADMIN', if(regexp_matches(role_name, 'DEVELOPER|WRITE'), 'DEVELOPER', 'READ_ONLY'))
           AS permission_level
FROM query_history GROUP BY 1
