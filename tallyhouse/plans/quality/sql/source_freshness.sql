-- reads: feed_deliveries
SELECT table_name, source_system, count(*) AS row_count, max(loaded) AS last_load,
       date_diff('hour', date_trunc('hour', last_load), TIMESTAMP '2025-06-26 23:00:00') AS hours_since_load,
       CASE WHEN hours_since_load <= if(table_name = 'customer_master', 48, 24) THEN 'FRESH'
            WHEN hours_since_load <= if(table_name = 'customer_master', 72, 48) THEN 'WARNING' ELSE 'STALE'
       END AS freshness_status,
       CASE WHEN hours_since_load > 72 THEN 'CRITICAL' WHEN hours_since_load > 48 THEN 'HIGH'
            WHEN hours_since_load > 24 THEN 'MEDIUM' END AS alert_severity
FROM feed_deliveries
GROUP BY 1, 2
