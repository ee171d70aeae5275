SELECT query_id, start_time AS error_time, user_name, warehouse_name, schema_name, query_type, error_code,
       CASE WHEN regexp_matches(folded, 'syntax error') THEN 'SYNTAX_ERROR'
            WHEN regexp_matches(folded, 'object does not exist') THEN 'OBJECT_NOT_FOUND'
            WHEN regexp_matches(folded, 'access denied|insufficient privileges') THEN 'ACCESS_DENIED'
            WHEN regexp_matches(folded, 'invalid identifier') THEN 'INVALID_IDENTIFIER'
            WHEN regexp_matches(folded, '(?s)timeout|exceeded.*time') THEN 'TIMEOUT'
            WHEN regexp_matches(folded, 'resource|memory') THEN 'RESOURCE_LIMIT'
            WHEN regexp_matches(folded, '(?s)duplicate|unique.*constraint') THEN 'CONSTRAINT_VIOLATION'
            WHEN regexp_matches(folded, 'not null') THEN 'NULL_CONSTRAINT'
            WHEN regexp_matches(folded, 'division by zero') THEN 'DIVISION_BY_ZERO'
            WHEN regexp_matches(folded, 'conversion|cast') THEN 'TYPE_CONVERSION' ELSE 'OTHER' END AS error_category,
       coalesce(nullif(regexp_extract(query_text, '(?i:table)[[:space:]]+([\w.]+)', 1), ''),
                nullif(regexp_extract(query_text, '(?i:view)[[:space:]]+([\w.]+)', 1), ''),
                nullif(regexp_extract(error_message, '(?i:object)[[:space:]]+''([^'']+)''', 1), ''),
                'Unknown') AS affected_object
FROM (SELECT *, translate(error_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM query_history WHERE execution_status = 'FAIL')
