-- reads: ddl_change_log, model_executions
WITH RECURSIVE changes AS (
    SELECT lower(affected_object) AS name, change_time, ddl_operation,
           if(ddl_operation = 'RENAME', nullif(lower(regexp_extract(query_text, '(?i)\bto\s+([\w.]+)', 1)), ''), NULL) AS given,
           if(contains(given, '.'), given, regexp_extract(name, '^.*\.') || given) AS new_name,
           ddl_operation = 'DROP' OR given IS NOT NULL AS frees_name
    FROM ddl_change_log d JOIN query_history USING (query_id)
    WHERE d.execution_status = 'SUCCESS' AND object_type = 'TABLE' AND affected_object <> 'UNKNOWN'
      AND change_time < TIMESTAMP '2025-06-27'
), carried(name, since, altered, built) AS (
    SELECT * FROM (
        SELECT coalesce(new_name, name), change_time, change_time, NULL::TIMESTAMP FROM changes WHERE ddl_operation <> 'DROP'
        UNION ALL
        SELECT lower(node_id), start_time, NULL, start_time FROM model_executions
        WHERE status = 'SUCCESS' AND model_name IS NOT NULL AND start_time < TIMESTAMP '2025-06-27'
    )
    UNION ALL
    SELECT new_name, change_time, altered, built
    FROM carried e JOIN changes c ON c.name = e.name AND c.change_time > since AND new_name IS NOT NULL
    WHERE NOT EXISTS (FROM changes b WHERE b.frees_name AND b.name = e.name AND b.change_time > since
                                       AND b.change_time < c.change_time)
)
SELECT name AS table_name, max(altered) AS last_altered, max(built) AS last_built,
       DATE '2025-06-26' - coalesce(last_built, last_altered)::DATE AS days_inactive,
       CASE WHEN days_inactive > 30 THEN if(last_built IS NULL, 'ORPHAN', 'STALE') WHEN days_inactive > 14 THEN 'AGING'
            WHEN days_inactive > 7 THEN 'MODERATE' ELSE 'ACTIVE' END AS activity_status
FROM carried e
WHERE NOT EXISTS (FROM changes c WHERE c.frees_name AND c.name = e.name AND c.change_time > since)
GROUP BY 1
HAVING last_altered IS NOT NULL
