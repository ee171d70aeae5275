-- reads: finalized_runs
SELECT *, epoch_us(recovered_at) // 60000000 - epoch_us(run_started_at) // 60000000 AS minutes_to_recover
FROM (
    SELECT run_id, project_name, run_started_at, run_status, models_failed,
           (SELECT min(s.run_started_at) FROM finalized_runs s
            WHERE s.project_name = f.project_name AND s.run_status = 'SUCCESS' AND s.run_started_at > f.run_started_at)
               AS recovered_at
    FROM finalized_runs f WHERE run_status IN ('FAILED', 'ERROR')
)
