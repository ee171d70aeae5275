SELECT query_id, start_time, user_name, warehouse_name, list_sum(waits) / 1000 AS wait_seconds,
       100 * list_sum(waits) / nullif(total_elapsed_time, 0) AS wait_pct,
       ['OVERLOAD', 'PROVISIONING', 'REPAIR'][list_position(waits, list_max(waits))] AS wait_type,
       if(wait_seconds > 60, 'CRITICAL', if(wait_seconds > 30, 'HIGH', if(wait_seconds > 10, 'MEDIUM', 'LOW'))) AS severity
FROM (SELECT *, [queued_overload_time, queued_provisioning_time, queued_repair_time] AS waits FROM query_history)
WHERE list_max(waits) > 5000
