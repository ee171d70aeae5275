-- reads: build_critical_path
SELECT model_name, count(*) AS run_count, count(*) FILTER (is_critical AND critical_path_us > 0) AS critical_runs,
       count(*) FILTER (on_cycle) AS cyclic_runs, sum(if(is_critical, duration_us, 0)) / 1e6 AS critical_seconds,
       1e8 * critical_seconds / nullif(sum(critical_path_us), 0) AS path_share_pct, avg(slack_us) / 1e6 AS avg_slack_seconds
FROM build_critical_path GROUP BY model_name
