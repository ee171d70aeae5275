SELECT warehouse_name, start_time::DATE AS query_date, count(*) AS total_queries,
       count(*) FILTER (list_max(waits) > 5000) AS blocked_queries, coalesce(sum(list_sum(waits)), 0)::BIGINT AS wait_ms,
       count(*) FILTER (transaction_blocked_time > 5000) AS lock_waits,
       max(coalesce(transaction_blocked_time, 0)) AS max_lock_ms,
       coalesce(sum(bytes_spilled_to_local_storage), 0)::BIGINT AS local_spill_bytes,
       coalesce(sum(bytes_spilled_to_remote_storage), 0)::BIGINT AS remote_spill_bytes,
       avg(if(greatest(bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage) > 0, 100, 0)) AS spill_rate_pct,
       CASE WHEN remote_spill_bytes > 10 * pow(2, 30) THEN 'CRITICAL' WHEN local_spill_bytes > 50 * pow(2, 30) THEN 'HIGH'
            WHEN spill_rate_pct > 20 THEN 'MEDIUM' ELSE 'HEALTHY' END AS spill_status
FROM (SELECT *, [queued_overload_time, queued_provisioning_time, queued_repair_time] AS waits FROM query_history)
WHERE warehouse_name IS NOT NULL
GROUP BY 1, 2
