SELECT run_id, project_name, environment, entry.*
FROM (SELECT *, unnest(models) AS entry FROM build_runs)
WHERE entry IS NOT NULL
