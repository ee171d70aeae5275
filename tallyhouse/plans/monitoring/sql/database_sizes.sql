SELECT database_name, usage_date, sum(size_bytes) / pow(2, 30) AS size_gb,
       (sum(size_bytes) - lag(sum(size_bytes)) OVER (PARTITION BY database_name ORDER BY usage_date)) / pow(2, 30)
           AS growth_gb
FROM (SELECT DISTINCT * FROM storage_daily WHERE size_bytes IS NOT NULL)
GROUP BY 1, 2
