WITH lines AS (
    SELECT run_id AS log_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT run_id, string_split(log_text, chr(10)) AS parts FROM build_runs)
), numbered AS (
    SELECT *, count(*) FILTER (regexp_full_match(line, '={30} [0-9:.]+ \| [0-9a-f-]{36} ={30}'))
                  OVER (PARTITION BY log_name ORDER BY n) AS part
    FROM lines
), sections AS (
    SELECT regexp_extract(body, '\| (.{36})', 1) AS run_id, body
    FROM (SELECT regexp_replace(string_agg(line, chr(10) ORDER BY n), '[[:space:]]+$', '') AS body
          FROM numbered WHERE part > 0 GROUP BY log_name, part)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY length(body) DESC, body) = 1
)
SELECT run_id, length(body) AS log_size, len(string_split(body, chr(10))) AS line_count,
       len(regexp_extract_all(body, '(?i)\[error[[:space:]]?\]')) AS error_count,
       len(regexp_extract_all(body, '(?i)\[warn[[:space:]]?\]')) AS warning_count,
       nullif(regexp_extract(body, '(?i)\[error[[:space:]]?\].*'), '') AS first_error,
       coalesce(regexp_extract_all(body, 'Running with builder=(\d+\.\d+\.\d+)', 1)[1], 'unknown') AS tool_version,
       coalesce(regexp_extract_all(body, 'Command `cli (\w+)`', 1)[1], 'unknown') AS run_command,
       coalesce(regexp_extract_all(body, 'target=''(\w+)''', 1)[1], 'unknown') AS environment,
       CASE WHEN error_count > 0 THEN 'FAILED' WHEN warning_count > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS log_status
FROM sections
