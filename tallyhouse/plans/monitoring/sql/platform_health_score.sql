-- reads: model_regressions, model_failure_alerts, source_freshness
SELECT *, greatest(0, 100 - 15 * critical_regressions - 8 * high_regressions - 20 * critical_failing_models
                      - 10 * high_failing_models - 10 * critical_stale_sources - 5 * high_stale_sources) AS health_score,
       CASE WHEN critical_failing_models + critical_stale_sources > 0 THEN 'CRITICAL'
            WHEN critical_regressions > 0 THEN 'WARNING' WHEN high_failing_models > 0 THEN 'ATTENTION' ELSE 'HEALTHY'
       END AS health_status
FROM (
    SELECT (SELECT count(*) FROM model_regressions WHERE severity = 'CRITICAL') AS critical_regressions,
           (SELECT count(*) FROM model_regressions WHERE severity = 'HIGH') AS high_regressions,
           (SELECT count(DISTINCT model_name) FROM model_failure_alerts WHERE severity = 'CRITICAL')
               AS critical_failing_models,
           (SELECT count(DISTINCT model_name) FROM model_failure_alerts WHERE severity = 'HIGH') AS high_failing_models,
           (SELECT count(*) FROM source_freshness WHERE alert_severity = 'CRITICAL') AS critical_stale_sources,
           (SELECT count(*) FROM source_freshness WHERE alert_severity = 'HIGH') AS high_stale_sources
)
