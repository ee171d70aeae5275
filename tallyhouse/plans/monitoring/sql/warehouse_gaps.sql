-- reads: statement_runs
SELECT warehouse_name, query_id, start_us, end_us,
       max(end_us) OVER (PARTITION BY warehouse_name ORDER BY start_us, query_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM statement_runs WHERE warehouse_name IS NOT NULL
