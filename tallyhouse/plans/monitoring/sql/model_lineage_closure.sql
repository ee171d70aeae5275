-- reads: model_dependencies
WITH RECURSIVE paths(model_name, upstream_name, distance) USING KEY (model_name, upstream_name) AS (
    SELECT model_name, source_name, 1 FROM model_dependencies
    UNION ALL
    SELECT DISTINCT p.model_name, d.source_name, p.distance + 1
    FROM paths p
    JOIN model_dependencies d ON d.model_name = p.upstream_name AND d.source_name <> p.model_name
    ANTI JOIN recurring.paths known ON known.model_name = p.model_name AND known.upstream_name = d.source_name
)
SELECT *, upstream_name NOT IN (SELECT model_name FROM model_dependencies) AS is_root FROM paths
