SELECT query_id, start_time, total_elapsed_time, rows_produced,
       CASE WHEN regexp_matches(folded, '(?s)not.*null') THEN 'not_null' WHEN contains(folded, 'unique') THEN 'unique'
            WHEN contains(folded, 'relationships') THEN 'relationships'
            WHEN contains(folded, 'accepted_values') THEN 'accepted_values' ELSE 'generic' END AS test_type,
       nullif(regexp_extract(folded, 'from[[:space:]]+(\w+\.\w+)', 1), '') AS tested_table,
       execution_status = 'SUCCESS' AND rows_produced = 0 AS has_passed,
       execution_status = 'SUCCESS' AND rows_produced > 0 AS has_failed, execution_status = 'FAIL' AS has_errored
FROM (SELECT *, translate(query_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM query_history WHERE query_type = 'SELECT')
WHERE contains(folded, 'data_test') OR (contains(folded, 'count(*)') AND regexp_matches(folded, '(?s)where.*not'))
