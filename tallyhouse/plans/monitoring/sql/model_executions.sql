SELECT query_id, start_time, schema_name, warehouse_name,
       coalesce(nullif(regexp_extract(query_text, '(?i:table)[[:space:]]+([\w.]+)', 1), ''),
                nullif(regexp_extract(query_text, '(?i:view)[[:space:]]+([\w.]+)', 1), ''),
                nullif(regexp_extract(query_text, '(?i:into)[[:space:]]+([\w.]+)', 1), '')) AS node_id,
       nullif(lower(string_split(node_id, '.')[-1]), '') AS model_name, execution_status AS status,
       total_elapsed_time / 1000 AS runtime_seconds, rows_produced AS rows_affected, bytes_written
FROM query_history
WHERE execution_status IN ('SUCCESS', 'FAIL')
  AND regexp_matches(query_text, '(?is)create.*or.*replace.*(table|view)|(insert|merge).*into|delete.*from')
