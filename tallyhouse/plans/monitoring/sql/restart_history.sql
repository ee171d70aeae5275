-- reads: finalized_runs
SELECT run_id, project_name, run_started_at, run_status, models_run, models_failed,
       if(models_run < 10, 'SELECTIVE_RETRY', 'FULL_BUILD') AS run_type, models_executed, failed_models,
       if(models_run < 10, row_number() OVER (PARTITION BY project_name, models_run < 10 ORDER BY run_started_at, run_id), 1)
           AS retry_sequence
FROM finalized_runs LEFT JOIN (
    SELECT run_id, string_agg(DISTINCT model_name, ', ' ORDER BY model_name) AS models_executed,
           string_agg(DISTINCT model_name, ', ' ORDER BY model_name) FILTER (status IN ('FAIL', 'ERROR')) AS failed_models
    FROM model_log_entries GROUP BY 1
) USING (run_id)
