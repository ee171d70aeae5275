-- reads: warehouse_load_hourly, warehouse_minutes
SELECT 'HIGH_UTILIZATION' AS alert_type, warehouse_name AS entity, hour_start AS observed_at,
       utilization_pct AS metric_value, if(metric_value > 90, 'CRITICAL', if(metric_value > 80, 'HIGH', 'MEDIUM')) AS severity
FROM warehouse_load_hourly WHERE hour_start::DATE = '2025-06-26' AND hour(hour_start) >= 18 AND utilization_pct > 75
UNION ALL
SELECT 'LOW_UTILIZATION', warehouse_name, hour_start, utilization_pct, 'LOW'
FROM warehouse_load_hourly WHERE hour_start::DATE = '2025-06-26' AND utilization_pct < 10 AND query_count > 10
UNION ALL
SELECT 'HIGH_QUEUE_TIME', warehouse_name, hour_start, avg(queue_seconds) AS wait,
       if(wait > 30, 'CRITICAL', if(wait > 15, 'HIGH', 'MEDIUM'))
FROM warehouse_minutes GROUP BY 2, 3 HAVING wait > 10
