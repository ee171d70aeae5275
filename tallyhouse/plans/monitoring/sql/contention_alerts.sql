-- reads: warehouse_minutes, warehouse_contention, lock_waits
SELECT 'LOCK_CONTENTION' AS alert_type, affected_table AS entity, start_time AS observed_at, query_id AS record_id,
       wait_seconds AS metric_value, severity
FROM lock_waits WHERE start_time::DATE = '2025-06-26' AND wait_seconds > 30
UNION ALL
SELECT 'LONG_WAIT_TIME', query_id, start_time, query_id, (queued + queued_repair_time) / 1000,
       CASE WHEN queued > 60000 THEN 'CRITICAL' WHEN queued > 30000 THEN 'HIGH' WHEN queued > 10000 THEN 'MEDIUM' ELSE 'LOW' END
FROM (SELECT *, queued_overload_time + queued_provisioning_time AS queued FROM query_history)
WHERE start_time::DATE = '2025-06-26' AND queued + queued_repair_time > 30000
UNION ALL
SELECT 'HIGH_CONCURRENCY', warehouse_name, hour_start, NULL, max(started) AS peak,
       if(peak > 100, 'CRITICAL', if(peak > 50, 'HIGH', 'MEDIUM'))
FROM warehouse_minutes GROUP BY 2, 3 HAVING peak > 40
UNION ALL
SELECT 'REMOTE_SPILL', warehouse_name, query_date::TIMESTAMP, NULL, remote_spill_bytes / pow(2, 30) AS spilled, 'CRITICAL'
FROM warehouse_contention WHERE query_date IN ('2025-06-25', '2025-06-26') AND spilled > 1
