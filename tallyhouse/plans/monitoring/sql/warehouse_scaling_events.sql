-- reads: warehouse_busy_sessions
WITH sizes AS (
    SELECT warehouse_name, start_time, bool_or(queued_overload_time > 0) AS queued,
           max(list_position(['X-Small', 'Small', 'Medium', 'Large', 'X-Large', '2X-Large', '3X-Large', '4X-Large'],
                             warehouse_size)) AS size
    FROM query_history WHERE warehouse_name IS NOT NULL GROUP BY ALL HAVING size > 0
), changes AS (
    SELECT warehouse_name, start_time, size - lag(size) OVER log AS growth, lag(queued) OVER log AS queued
    FROM sizes WINDOW log AS (PARTITION BY warehouse_name ORDER BY start_time)
)
SELECT warehouse_name, start_time AS event_time, if(growth > 0, 'SCALE_UP', 'SCALE_DOWN') AS event_name,
       if(growth > 0 AND queued, 'QUERY_QUEUED', NULL) AS event_reason
FROM changes WHERE growth <> 0
UNION ALL SELECT warehouse_name, resumed_at, 'RESUME', NULL FROM warehouse_busy_sessions
UNION ALL SELECT warehouse_name, suspended_at, 'SUSPEND', 'IDLE' FROM warehouse_busy_sessions
