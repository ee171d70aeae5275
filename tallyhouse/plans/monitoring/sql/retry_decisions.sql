-- reads: finalized_runs
SELECT project_name, run_id AS last_run_id, run_status AS last_run_status,
       if(run_status = 'FAILED' AND failed IS NOT NULL AND run_started_at >= TIMESTAMP '2025-06-26',
          'RETRY', 'FULL_BUILD') AS decision,
       CASE WHEN decision = 'RETRY' THEN failed END AS selector
FROM finalized_runs
LEFT JOIN (
    SELECT run_id, string_agg(model_name || '+', ' ' ORDER BY model_name) AS failed
    FROM (SELECT DISTINCT run_id, model_name FROM model_log_entries WHERE status IN ('FAIL', 'ERROR'))
    GROUP BY 1
) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY run_started_at DESC, run_id DESC) = 1
