WITH days AS (
    SELECT log_date, count(query_id) AS total_queries, count(*) FILTER (execution_status = 'FAIL') AS error_count,
           100 * error_count / nullif(total_queries, 0) AS error_rate_pct
    FROM (SELECT unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE AS log_date
          FROM query_history)
    LEFT JOIN query_history ON start_time::DATE = log_date
    GROUP BY 1
)
SELECT *, CASE WHEN error_rate_pct > 2 * rate_7day_avg THEN 'ANOMALY'
               WHEN error_rate_pct > 1.5 * rate_7day_avg THEN 'SPIKE'
               WHEN error_rate_pct > 5 THEN 'ELEVATED' ELSE 'NORMAL' END AS trend_status,
       CASE WHEN error_count = 0 THEN 'ERROR_FREE' WHEN error_count < 5 THEN 'LOW' WHEN error_count < 20 THEN 'MODERATE'
            WHEN error_count < 50 THEN 'HIGH' ELSE 'CRITICAL' END AS day_status
FROM (
    SELECT *, avg(error_rate_pct) OVER (ORDER BY log_date ROWS 6 PRECEDING) AS rate_7day_avg,
           stddev_samp(error_rate_pct) OVER (ORDER BY log_date ROWS 29 PRECEDING) AS rate_30day_stddev
    FROM days
)
