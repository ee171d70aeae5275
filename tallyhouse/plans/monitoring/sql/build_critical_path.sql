-- reads: batch_tracking, model_dependencies
WITH RECURSIVE models AS (
    SELECT run_id, model_name AS model, greatest(round(execution_seconds * 1e6)::BIGINT, 0) AS duration_us,
           translate(model_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM batch_tracking
), reads AS (
    SELECT reader.run_id, reader.model, source.model AS needs, reader.duration_us AS own_us, source.duration_us AS needed_us
    FROM models reader JOIN model_dependencies ON reader.folded = model_name
    JOIN models source ON source.run_id = reader.run_id AND source.folded = source_name
), reaches AS (
    SELECT run_id, model, needs FROM reads
    UNION
    SELECT reaches.run_id, reaches.model, reads.needs
    FROM reaches JOIN reads ON reads.run_id = reaches.run_id AND reads.model = reaches.needs
), acyclic AS (
    FROM reads ANTI JOIN reaches back ON back.run_id = reads.run_id AND back.model = reads.needs AND back.needs = reads.model
), heads AS (
    SELECT run_id, model, 0::BIGINT AS length FROM models
    UNION
    SELECT heads.run_id, acyclic.model, length + needed_us
    FROM heads JOIN acyclic ON acyclic.run_id = heads.run_id AND acyclic.needs = heads.model
), tails AS (
    SELECT run_id, model, 0::BIGINT AS length FROM models
    UNION
    SELECT run_id, needs, length + own_us FROM tails JOIN acyclic USING (run_id, model)
), timed AS (
    SELECT *, max(head + duration_us) OVER (PARTITION BY run_id) AS critical_path_us
    FROM models
    JOIN (SELECT run_id, model, max(length) AS head FROM heads GROUP BY ALL) USING (run_id, model)
    JOIN (SELECT run_id, model, max(length) AS tail FROM tails GROUP BY ALL) USING (run_id, model)
    LEFT JOIN (FROM reaches WHERE model = needs) USING (run_id, model)
)
SELECT run_id, model AS model_name, duration_us, needs IS NOT NULL AS on_cycle, head AS earliest_start_us,
       critical_path_us, critical_path_us - head - duration_us - tail AS slack_us, slack_us = 0 AS is_critical
FROM timed
