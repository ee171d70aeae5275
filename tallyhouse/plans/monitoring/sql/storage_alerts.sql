-- reads: database_sizes
WITH trends AS (
    SELECT database_name, avg(coalesce(growth_gb, 0)) AS growth,
           (max(size_gb) FILTER (usage_date >= '2025-06-23') + 365 * growth) * 23 / 1024 AS cost
    FROM database_sizes WHERE usage_date BETWEEN '2025-05-27' AND '2025-06-26'
    GROUP BY 1 HAVING max(usage_date) >= '2025-06-23'
)
SELECT 'LARGE_TABLE' AS alert_type, database_name || '.' || schema_name || '.' || table_name AS entity,
       table_id::TEXT AS record_id, size_bytes / pow(2, 30) AS metric_value, if(metric_value > 50, 'HIGH', 'MEDIUM') AS severity
FROM table_inventory WHERE table_type = 'BASE TABLE' AND metric_value > 10
UNION ALL
SELECT 'RAPID_GROWTH', database_name, NULL, growth, if(growth > 5, 'CRITICAL', if(growth > 1, 'HIGH', 'MEDIUM'))
FROM trends WHERE growth > 0.5
UNION ALL
SELECT 'HIGH_COST_PROJECTION', database_name, NULL, cost, if(cost > 100, 'HIGH', 'MEDIUM') FROM trends WHERE cost > 50
