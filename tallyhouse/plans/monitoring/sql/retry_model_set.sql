-- reads: retry_decisions, model_lineage_closure
WITH entries AS (
    SELECT d.project_name, status,
           translate(model_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM retry_decisions d JOIN model_log_entries ON run_id = last_run_id
    WHERE decision = 'RETRY' AND model_name IS NOT NULL
), affected AS (
    SELECT project_name, folded AS model_name, 0 AS steps FROM entries WHERE status IN ('FAIL', 'ERROR')
    UNION ALL SELECT project_name, model_name, distance
              FROM entries JOIN model_lineage_closure ON upstream_name = folded WHERE status IN ('FAIL', 'ERROR')
)
SELECT a.project_name, model_name, min(steps) AS distance, count(folded) > 0 AS in_last_run
FROM affected a LEFT JOIN entries e ON e.project_name = a.project_name AND e.folded = a.model_name
GROUP BY 1, 2
