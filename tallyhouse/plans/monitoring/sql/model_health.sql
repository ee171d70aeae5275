-- reads: model_cost_ranking, model_performance_trend
SELECT model_name, run_count, avg_seconds, cost_usd / run_count AS cost_per_run_usd,
       1000 * cost_usd / nullif(total_rows, 0) AS cost_per_1k_rows_usd, latest_trend,
       CASE WHEN latest_trend = 'DEGRADED' THEN 'DEGRADING' WHEN avg_seconds > 300 THEN 'SLOW'
            WHEN rows_per_second <= 100 THEN 'INEFFICIENT' WHEN avg_seconds <= 10 THEN 'HEALTHY' ELSE 'NORMAL' END AS health,
       if(total_seconds > 3600, 'HIGH', if(total_seconds > 600, 'MEDIUM', 'LOW')) AS tuning_priority
FROM model_cost_ranking
JOIN (SELECT model_name, last(trend ORDER BY run_date) AS latest_trend FROM model_performance_trend GROUP BY 1)
    USING (model_name)
