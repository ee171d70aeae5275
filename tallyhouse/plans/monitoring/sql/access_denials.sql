-- reads: error_log
SELECT role_name, e.schema_name,
       if(error_message ILIKE '%insufficient privileges%', 'GRANT', 'CHECK_OWNERSHIP') AS remedy,
       count(*) AS denials, count(DISTINCT e.user_name) AS affected_users, max(error_time) AS last_denial
FROM error_log e JOIN query_history USING (query_id)
WHERE error_category = 'ACCESS_DENIED'
GROUP BY 1, 2, 3
