SELECT table_name, source_system, count(*) AS row_count, max(created_ts) AS last_load,
       date_diff('hour', date_trunc('hour', last_load), TIMESTAMP '2025-06-26 23:00:00') AS hours_since_load,
       if(hours_since_load <= 24, 'FRESH', if(hours_since_load <= 48, 'WARNING', 'STALE')) AS freshness_status,
       CASE WHEN hours_since_load > 72 THEN 'CRITICAL' WHEN hours_since_load > 48 THEN 'HIGH'
            WHEN hours_since_load > 24 THEN 'MEDIUM' END AS alert_severity
FROM (
    SELECT 'holdings' AS table_name, source_system, created_ts FROM holdings
    UNION ALL SELECT 'fund_transactions', source_system, created_ts FROM fund_transactions
    UNION ALL SELECT 'market_rates', source_system, created_ts FROM market_rates
)
GROUP BY 1, 2
