-- reads: model_regressions, model_failure_alerts, source_freshness, integrity_issue_list, warehouse_cost_daily
-- reads: warehouse_alerts
SELECT category, severity, affected_object, coalesce(since, TIMESTAMP '2025-06-26 23:59:59') AS triggered_at,
       date_diff('minute', date_trunc('minute', triggered_at), TIMESTAMP '2025-06-26 23:59:00') AS minutes_open,
       CASE WHEN minutes_open > 1440 THEN 'OVER_24H' WHEN minutes_open > 240 THEN 'OVER_4H'
            WHEN minutes_open > 60 THEN 'OVER_1H' ELSE 'RECENT' END AS age_status,
       if(severity = 'CRITICAL', if(category IN ('MODEL_FAILURE', 'DATA_INTEGRITY'), 'P0', 'P1'),
          if(category IN ('MODEL_FAILURE', 'PERFORMANCE'), 'P1', 'P2')) AS priority
FROM (
    SELECT 'MODEL_FAILURE' AS category, severity, model_name AS affected_object, failure_time AS since
    FROM model_failure_alerts WHERE failure_time < '2025-06-27'
    UNION ALL SELECT 'PERFORMANCE', severity, model_name, NULL FROM model_regressions
    UNION ALL SELECT 'STALE_SOURCE', alert_severity, table_name || '|' || source_system, NULL FROM source_freshness
    UNION ALL SELECT 'DATA_INTEGRITY', severity, subject, NULL FROM integrity_issue_list
    UNION ALL SELECT 'COST_ANOMALY', severity, warehouse_name, NULL FROM warehouse_cost_daily
              WHERE usage_date BETWEEN '2025-06-23' AND '2025-06-26'
    UNION ALL SELECT 'WAREHOUSE', severity, entity, observed_at FROM warehouse_alerts
)
WHERE severity IN ('CRITICAL', 'HIGH')
