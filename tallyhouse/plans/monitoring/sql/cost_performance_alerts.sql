-- reads: warehouse_cost_monthly, warehouse_load_hourly, model_regressions, model_cost_ranking
SELECT alert_name, min(level) AS severity, count(*) AS hit_count, list_sort(list_distinct(list(subject))) AS affected_objects
FROM (
    SELECT 'cost_spike' AS alert_name, severity AS level, warehouse_name AS subject
    FROM warehouse_cost_daily WHERE usage_date >= DATE '2025-06-25' AND severity IN ('CRITICAL', 'HIGH')
    UNION ALL SELECT 'monthly_budget', if(total_cost_usd > 200, 'CRITICAL', if(total_cost_usd > 150, 'HIGH', 'MEDIUM')), NULL
              FROM warehouse_cost_monthly WHERE usage_month = DATE '2025-06-01' AND total_cost_usd > 100
    UNION ALL SELECT 'queue_time', queue_status, warehouse_name FROM warehouse_load_hourly
              WHERE hour_start >= TIMESTAMP '2025-06-26' AND queue_status IN ('CRITICAL', 'HIGH')
    UNION ALL SELECT 'model_regression', severity, model_name FROM model_regressions WHERE severity IN ('CRITICAL', 'HIGH')
    UNION ALL SELECT 'high_cost_model', if(cost_usd > 20, 'CRITICAL', if(cost_usd > 10, 'HIGH', 'MEDIUM')), model_name
              FROM model_cost_ranking WHERE cost_usd > 5
    UNION ALL SELECT 'slow_model', if(avg_seconds > 600, 'CRITICAL', 'HIGH'), model_name
              FROM model_cost_ranking WHERE avg_seconds > 300
    UNION ALL SELECT 'inefficient_load', 'MEDIUM', model_name FROM model_cost_ranking WHERE efficiency = 'INEFFICIENT'
    UNION ALL SELECT 'long_statement', if(total_elapsed_time > 600000, 'CRITICAL', 'HIGH'), query_id FROM query_history
              WHERE execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2025-06-26' AND total_elapsed_time > 300000
)
GROUP BY 1
