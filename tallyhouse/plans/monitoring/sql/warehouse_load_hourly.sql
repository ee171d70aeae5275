WITH started AS (
    SELECT *, date_trunc('hour', start_time) AS hour_start, queued_overload_time / 1000 AS queue_seconds
    FROM query_history WHERE execution_status = 'SUCCESS' AND warehouse_name IS NOT NULL
)
SELECT *
FROM (
    SELECT warehouse_name, hour_start, count(*) AS query_count, count(DISTINCT user_name) AS unique_users,
           sum(total_elapsed_time) / 36000 AS utilization_pct, avg(queued_overload_time) / 1000 AS avg_queue_seconds,
           quantile_cont(queue_seconds, 0.95) AS p95_queue_seconds, count(*) FILTER (queue_seconds > 5) AS queued_queries,
           CASE WHEN avg_queue_seconds > 30 THEN 'CRITICAL' WHEN avg_queue_seconds > 10 THEN 'HIGH'
                WHEN avg_queue_seconds > 5 THEN 'WARNING' WHEN avg_queue_seconds > 0 THEN 'MODERATE' ELSE 'HEALTHY'
           END AS queue_status
    FROM started GROUP BY 1, 2
) JOIN (
    SELECT warehouse_name, hour_start, max(n) AS peak_concurrent, quantile_cont(n, 0.95) AS p95_concurrent
    FROM (SELECT warehouse_name, hour_start, minute(start_time), count(*) AS n FROM started GROUP BY 1, 2, 3)
    GROUP BY 1, 2
) USING (warehouse_name, hour_start)
