WITH errors AS (
    SELECT *, regexp_replace(error_message, '''[^'']*''|"[^"]*"', '<*>', 'g') AS unquoted,
           [if(regexp_full_match(piece, '\w[\w.]*') AND NOT regexp_full_match(piece, '[A-Za-z]+'), '<*>', piece)
            FOR piece IN regexp_extract_all(unquoted, '\w(?:[\w.]*\w)?|\W+')] AS pieces,
           count(*) OVER (PARTITION BY error_message) AS repeats
    FROM query_history WHERE execution_status = 'FAIL'
)
SELECT if(error_message = '', '', trim(regexp_replace(array_to_string(pieces, ''), '[[:space:]]+', ' ', 'g'), ' ')) AS template,
       count(*) AS occurrence_count, count(DISTINCT error_message) AS distinct_messages,
       count(DISTINCT user_name) AS users_affected, min(start_time) AS first_seen, max(start_time) AS last_seen,
       first(error_message ORDER BY repeats DESC, error_message) AS example_message
FROM errors GROUP BY 1
