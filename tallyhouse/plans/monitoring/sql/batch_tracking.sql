-- reads: finalized_runs
SELECT run_id, entry.model_name, md5(run_id || entry.model_name) AS batch_id, project_name, environment, run_started_at,
       run_status, entry.status AS model_status, entry.materialization, entry.rows_affected,
       (epoch_us(entry.ended_at) - epoch_us(entry.started_at)) / 1e6 AS execution_seconds
FROM (SELECT run_id, environment, unnest(models) AS entry, generate_subscripts(models, 1) AS place FROM build_runs)
JOIN finalized_runs USING (run_id)
WHERE entry.model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, entry.model_name ORDER BY place) = 1
