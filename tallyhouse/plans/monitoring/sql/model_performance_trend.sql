-- reads: model_executions
SELECT *, 100 * avg_seconds / nullif(baseline_avg, 0) AS pct_of_baseline,
       CASE WHEN round(avg_seconds - 1.5 * moving_avg, 9) > 0 THEN 'DEGRADED'
            WHEN round(avg_seconds - 1.2 * moving_avg, 9) > 0 THEN 'SLOWING'
            WHEN round(avg_seconds - 0.8 * moving_avg, 9) < 0 THEN 'IMPROVED' ELSE 'STABLE' END AS trend
FROM (
    SELECT *, avg(avg_seconds) OVER (PARTITION BY model_name ORDER BY run_date ROWS 6 PRECEDING) AS moving_avg,
           avg(avg_seconds) OVER (PARTITION BY model_name ORDER BY run_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
               AS baseline_avg
    FROM (
        SELECT model_name, start_time::DATE AS run_date, count(*) AS run_count, avg(runtime_seconds) AS avg_seconds
        FROM model_executions WHERE status = 'SUCCESS' AND model_name IS NOT NULL GROUP BY 1, 2
    )
)
