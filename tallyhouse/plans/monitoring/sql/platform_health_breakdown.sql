-- reads: platform_health_score
SELECT finding, finding_count, finding_count * points AS points_lost, if(finding_count > 0, 'ACTION_NEEDED', 'OK') AS status
FROM (UNPIVOT (SELECT * EXCLUDE (health_score, health_status) FROM platform_health_score)
      ON COLUMNS(*) INTO NAME finding VALUE finding_count)
JOIN (VALUES ('critical_regressions', 15), ('high_regressions', 8), ('critical_failing_models', 20),
             ('high_failing_models', 10), ('critical_stale_sources', 10), ('high_stale_sources', 5)) weights(finding, points)
    USING (finding)
