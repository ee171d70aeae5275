SELECT warehouse_name, count(*) AS active_hours, avg(utilization) AS avg_utilization_pct,
       avg(impact) AS avg_queue_impact_pct, count(*) FILTER (utilization > 80) AS busy_hours,
       count(*) FILTER (n > 100 AND queued > 5000) AS congested_hours,
       count(*) FILTER (n < 10 AND utilization < 10) AS idle_hours,
       if(congested_hours > 0, 'SCALE_UP', if(idle_hours > active_hours / 2, 'SCALE_DOWN', 'KEEP')) AS advice
FROM (
    SELECT warehouse_name, date_trunc('hour', start_time), count(*) AS n, sum(total_elapsed_time) / 36000 AS utilization,
           avg(queued_overload_time) AS queued,
           100 * sum(queued_overload_time) / nullif(sum(total_elapsed_time), 0) AS impact
    FROM query_history WHERE execution_status = 'SUCCESS' AND warehouse_name IS NOT NULL GROUP BY 1, 2
)
GROUP BY 1
