-- reads: statement_runs, warehouse_busy_sessions
WITH runs AS (
    FROM statement_runs WHERE warehouse_name IS NOT NULL
), stretches AS (
    SELECT warehouse_name, moment, lead(moment) OVER (PARTITION BY warehouse_name ORDER BY moment) - moment AS length_us
    FROM (SELECT DISTINCT warehouse_name, unnest([start_us, end_us]) AS moment FROM runs)
), split AS (
    SELECT query_id, length_us / count(*) OVER (PARTITION BY warehouse_name, moment) / 1e6 AS seconds
    FROM stretches JOIN runs USING (warehouse_name) WHERE start_us <= moment AND moment < end_us
), used AS (
    SELECT warehouse_name, user_name, count(*) AS statements, sum(end_us - start_us) / 1e6 AS elapsed,
           coalesce(sum(seconds), 0) AS busy
    FROM runs LEFT JOIN (SELECT query_id, sum(seconds) AS seconds FROM split GROUP BY 1) USING (query_id)
    GROUP BY 1, 2
), parts AS (
    SELECT *, if(sum(busy) OVER whole > 0, busy / sum(busy) OVER whole, statements / sum(statements) OVER whole) AS part
    FROM used WINDOW whole AS (PARTITION BY warehouse_name)
)
SELECT warehouse_name, user_name, statements AS statement_count, elapsed AS elapsed_seconds, busy AS busy_seconds,
       part * idle AS idle_seconds, busy + part * idle AS charged_seconds, 100 * part AS charged_pct
FROM parts
JOIN (SELECT warehouse_name, sum(idle_seconds) AS idle FROM warehouse_busy_sessions GROUP BY 1) USING (warehouse_name)
