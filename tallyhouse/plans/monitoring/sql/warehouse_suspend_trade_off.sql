-- reads: warehouse_gaps
SELECT warehouse_name, seconds AS suspend_after_seconds, 1 + count(*) FILTER (pause > seconds * 1000000) AS resume_count,
       (max(end_us) - min(start_us) - sum(pause)) / 1e6 AS busy_seconds,
       seconds + sum(least(pause, seconds * 1000000)) / 1e6 AS idle_seconds,
       100 * idle_seconds / (idle_seconds + busy_seconds) AS idle_pct
FROM (SELECT *, greatest(start_us - busy_until, 0) AS pause, unnest([10, 30, 60, 120, 300, 600]) AS seconds
      FROM warehouse_gaps)
GROUP BY warehouse_name, seconds
