-- reads: database_sizes
SELECT *, avg(growth_gb) OVER (PARTITION BY database_name ORDER BY usage_date ROWS 6 PRECEDING) AS growth_7day_avg_gb,
       size_gb * 23 / 1024 AS monthly_cost_usd
FROM database_sizes
