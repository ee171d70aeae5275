SELECT CASE WHEN mb > 10240 THEN 'LARGE' WHEN mb > 1024 THEN 'MEDIUM' WHEN mb > 100 THEN 'SMALL' ELSE 'TINY' END AS size_tier,
       count(*) AS table_count, sum(mb) / 1024 AS size_gb, 23 * size_gb / 1024 AS monthly_cost_usd,
       sum(row_count) / nullif(sum(mb), 0) AS rows_per_mb
FROM (SELECT size_bytes / pow(2, 20) AS mb, row_count FROM table_inventory)
GROUP BY 1
