-- reads: statement_credits
SELECT *, 100 * (credits - credits_7day_avg) / nullif(credits_7day_avg, 0) AS variance_pct,
       CASE WHEN variance_pct > 100 THEN 'CRITICAL' WHEN variance_pct > 50 THEN 'HIGH'
            WHEN variance_pct > 25 THEN 'MEDIUM' WHEN variance_pct < -25 THEN 'LOW' END AS severity
FROM (
    SELECT *, 3 * credits AS cost_usd,
           avg(credits) OVER (PARTITION BY warehouse_name ORDER BY usage_date ROWS 6 PRECEDING) AS credits_7day_avg
    FROM (
        SELECT start_time::DATE AS usage_date, warehouse_name, count(*) AS query_count, sum(used) AS credits
        FROM statement_credits WHERE execution_status = 'SUCCESS' GROUP BY 1, 2
    )
)
