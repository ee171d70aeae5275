SELECT query_id, start_time AS change_time, user_name, execution_status,
       split_part(query_type, '_', 1) AS ddl_operation,
       replace(split_part(query_type, '_', 2), 'COLUMN', 'OTHER') AS object_type,
       coalesce(nullif(regexp_extract(
           query_text, '(?i:(?:table|view|schema)\s+(?:if\s+(?:not\s+)?exists\s+)?)([\w.]+)', 1), ''), 'UNKNOWN')
           AS affected_object,
       CASE ddl_operation WHEN 'DROP' THEN 'CRITICAL'
            WHEN 'ALTER' THEN if(regexp_matches(query_text, '(?is)drop.*column|modify.*type'), 'HIGH', 'MEDIUM')
            ELSE 'LOW' END AS severity
FROM query_history
WHERE regexp_full_match(query_type,
                        '(CREATE|ALTER|DROP)_(TABLE|VIEW|SCHEMA)|CREATE_TABLE_AS_SELECT|RENAME_(TABLE|COLUMN)')
