SELECT query_id, start_time, user_name, warehouse_name,
       coalesce(regexp_extract_all(query_text, '(?i:update|delete\s+from|(?:merge|insert)\s+into)\s+([\w.]+)', 1)[1],
                'Unknown') AS affected_table,
       transaction_blocked_time / 1000 AS wait_seconds,
       100 * transaction_blocked_time / nullif(total_elapsed_time, 0) AS wait_pct,
       if(wait_seconds > 60, 'CRITICAL', if(wait_seconds > 30, 'HIGH', if(wait_seconds > 10, 'MEDIUM', 'LOW'))) AS severity
FROM query_history
WHERE wait_seconds > 5
