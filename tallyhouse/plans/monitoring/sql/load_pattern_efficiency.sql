-- reads: timed_log_entries
SELECT layer_name, materialization, count(*) AS total_builds,
       count(*) FILTER (status IN ('FAIL', 'ERROR')) AS failed_builds, avg(if(status = 'SUCCESS', 100, 0)) AS success_rate_pct,
       avg(took) AS avg_seconds, max(took) AS max_seconds, sum(written)::BIGINT AS total_rows,
       total_rows / nullif(sum(took), 0) AS rows_per_second, max(started_at) AS last_build
FROM timed_log_entries GROUP BY 1, 2
