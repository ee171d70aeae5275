-- reads: model_executions
SELECT table_id, database_name, schema_name, table_name, size_bytes, last_build,
       greatest(last_build, last_altered) AS last_activity, DATE '2025-06-26' - last_activity::DATE AS days_inactive,
       if(last_build IS NULL, 'ORPHAN', 'STALE') AS activity_status, if(last_build IS NULL, 'MEDIUM', 'LOW') AS severity
FROM table_inventory LEFT JOIN (
    SELECT model_name, max(start_time) AS last_build FROM model_executions WHERE start_time < '2025-06-27' GROUP BY 1
) ON model_name = translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE table_type = 'BASE TABLE' AND days_inactive > 30
