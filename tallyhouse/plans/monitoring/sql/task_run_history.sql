-- reads: finalized_runs
SELECT run_id, task_name, after_task, scheduled_time, r.run_started_at, run_status,
       epoch_us(run_ended_at) // 1000000 - epoch_us(scheduled_time) // 1000000 AS duration_seconds,
       epoch_us(r.run_started_at) // 1000000 - epoch_us(scheduled_time) // 1000000 AS lag_seconds
FROM build_runs r JOIN finalized_runs USING (run_id)
WHERE task_name IS NOT NULL
