-- reads: layer_reconciliation, null_rate_profile, key_integrity, foreign_key_orphans
SELECT *, list_position(['CRITICAL', 'HIGH', 'MEDIUM'], severity) AS priority
FROM (
    SELECT 'PK_VIOLATION' AS issue_type, table_name AS subject, null_key_rows + duplicate_rows AS affected_rows,
           if(null_key_rows > 0, 'CRITICAL', 'HIGH') AS severity
    FROM key_integrity WHERE key_status <> 'VALID'
    UNION ALL SELECT 'FK_VIOLATION', relationship, sum(orphan_rows)::BIGINT, 'HIGH'
              FROM foreign_key_orphans WHERE orphan_rows > 0 GROUP BY relationship
    UNION ALL SELECT 'HIGH_NULL_RATE', column_name, null_count, if(quality_status = 'CRITICAL', 'HIGH', 'MEDIUM')
              FROM null_rate_profile WHERE quality_status IN ('CRITICAL', 'HIGH')
    UNION ALL SELECT 'CONSISTENCY_ISSUE', entity, abs(row_variance), if(consistency_status = 'MODERATE', 'MEDIUM', 'HIGH')
              FROM layer_reconciliation WHERE consistency_status IN ('SIGNIFICANT', 'MODERATE')
)
