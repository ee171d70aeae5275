-- reads: feed_deliveries
SELECT table_name, source_system,
       date_diff('hour', date_trunc('hour', max(loaded)), TIMESTAMP '2025-06-26 23:00:00') AS hours_since_load,
       count(DISTINCT loaded::DATE) FILTER (loaded::DATE BETWEEN '2025-06-20' AND '2025-06-26') AS load_days_last_week,
       CASE WHEN hours_since_load > 48 THEN 'CRITICAL' WHEN hours_since_load > 36 THEN 'HIGH'
            WHEN hours_since_load > 24 THEN 'MEDIUM' END AS severity
FROM feed_deliveries
GROUP BY 1, 2
