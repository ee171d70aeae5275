-- reads: statement_runs
WITH pieces AS (
    SELECT warehouse_name, hour_us, greatest(start_us, hour_us) AS first_us, least(end_us, hour_us + 3600000000) AS last_us
    FROM (SELECT *, unnest(range(start_us - start_us % 3600000000, end_us, 3600000000)) AS hour_us
          FROM statement_runs WHERE warehouse_name IS NOT NULL AND total_elapsed_time > 0)
), moments AS (
    SELECT warehouse_name, hour_us, moment, count(*) AS running
    FROM (SELECT DISTINCT warehouse_name, hour_us, first_us AS moment FROM pieces)
    JOIN pieces USING (warehouse_name, hour_us)
    WHERE first_us <= moment AND moment < last_us
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY warehouse_name, hour_us ORDER BY running DESC, moment) = 1
)
SELECT warehouse_name, make_timestamp(hour_us) AS hour_start, count(*) AS statement_count, running AS peak_running,
       make_timestamp(moment) AS peak_at, sum(last_us - first_us) / 3.6e9 AS avg_running,
       if(running > 100, 'VERY_HIGH', if(running > 50, 'HIGH', if(running > 20, 'MODERATE', 'NORMAL'))) AS concurrency_status
FROM pieces JOIN moments USING (warehouse_name, hour_us)
GROUP BY warehouse_name, hour_us, moment, running
