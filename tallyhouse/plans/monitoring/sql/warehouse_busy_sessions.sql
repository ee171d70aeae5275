-- reads: warehouse_gaps
SELECT warehouse_name, make_timestamp(min(start_us)) AS resumed_at,
       make_timestamp(max(end_us)) + INTERVAL 60 SECOND AS suspended_at, count(*) AS statement_count,
       (max(end_us) - min(start_us) - sum(pause)) / 1e6 AS busy_seconds, 60 + sum(pause) / 1e6 AS idle_seconds
FROM (
    SELECT *, if(start_us - busy_until BETWEEN 0 AND 60000000, start_us - busy_until, 0) AS pause,
           count(*) FILTER (start_us - busy_until > 60000000)
               OVER (PARTITION BY warehouse_name ORDER BY start_us, query_id) AS session
    FROM warehouse_gaps
)
GROUP BY warehouse_name, session
