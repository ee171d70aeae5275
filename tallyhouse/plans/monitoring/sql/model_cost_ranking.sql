-- reads: model_executions
SELECT model_name, count(*) AS run_count, sum(round(runtime_seconds * 1000)) / 1000 AS total_seconds,
       total_seconds / run_count AS avg_seconds, max(runtime_seconds) AS max_seconds,
       total_seconds / 1200 AS cost_usd, rank() OVER (ORDER BY total_seconds DESC) AS cost_rank,
       CASE WHEN cost_usd > 10 THEN 'HIGH' WHEN cost_usd > 5 THEN 'MODERATE' WHEN cost_usd > 1 THEN 'LOW'
            ELSE 'MINIMAL' END AS cost_tier,
       CASE WHEN avg_seconds > 300 THEN 'CRITICAL' WHEN avg_seconds > 60 THEN 'SLOW'
            WHEN avg_seconds > 10 THEN 'MODERATE' ELSE 'FAST' END AS performance_tier,
       sum(rows_affected)::BIGINT AS total_rows,
       CASE WHEN total_rows > 0 AND avg_seconds > 0 THEN avg(rows_affected) / avg_seconds END AS rows_per_second,
       CASE WHEN rows_per_second > 50000 THEN 'HIGHLY_EFFICIENT' WHEN rows_per_second > 10000 THEN 'EFFICIENT'
            WHEN rows_per_second > 1000 THEN 'MODERATE' WHEN rows_per_second > 100 THEN 'SLOW'
            WHEN rows_per_second > 0 THEN 'INEFFICIENT' END AS efficiency
FROM model_executions
WHERE status = 'SUCCESS' AND model_name IS NOT NULL
GROUP BY 1
