-- reads: model_executions
SELECT *, CASE WHEN source_count > 5 THEN 'HIGH' WHEN source_count > 3 THEN 'MODERATE' WHEN source_count > 1 THEN 'LOW'
               ELSE 'SIMPLE' END AS complexity
FROM (
    SELECT model_name, lower(last_part) AS source_name, count(DISTINCT query_id) AS statement_count,
           max(start_time) AS last_seen, count(*) OVER (PARTITION BY model_name) AS source_count
    FROM (
        SELECT m.*, unnest(regexp_extract_all(query_text, '\b(?i:from|join)[[:space:]]+[\w.]*\.(\w*)', 1)) AS last_part
        FROM model_executions m JOIN query_history USING (query_id)
        WHERE status = 'SUCCESS'
    )
    WHERE last_part <> '' AND lower(last_part) <> model_name
    GROUP BY 1, 2
)
