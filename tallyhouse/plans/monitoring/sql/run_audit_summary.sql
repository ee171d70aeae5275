-- reads: finalized_runs, run_log_archive
SELECT run_id, r.* EXCLUDE (run_id), duration_seconds - avg(duration_seconds) OVER () AS variance_from_avg_seconds,
       error_count AS log_errors, warning_count AS log_warnings
FROM finalized_runs r FULL JOIN run_log_archive USING (run_id)
