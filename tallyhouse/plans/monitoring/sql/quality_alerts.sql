-- reads: ddl_change_log, data_test_coverage, integrity_issue_list
SELECT alert_name, min(level) AS severity, count(*) AS hit_count, list_sort(list_distinct(list(subject))) AS affected_objects
FROM (
    SELECT 'schema_drift' AS alert_name, severity AS level, affected_object AS subject
    FROM ddl_change_log WHERE change_time >= TIMESTAMP '2025-06-26' AND severity <> 'LOW'
    UNION ALL SELECT 'test_coverage', if(test_count = 0, 'MEDIUM', 'HIGH'), model_name
              FROM data_test_coverage WHERE test_health = 'FAILING' OR test_count = 0
    UNION ALL SELECT 'data_integrity', severity, subject FROM integrity_issue_list WHERE priority <= 2
)
GROUP BY 1
