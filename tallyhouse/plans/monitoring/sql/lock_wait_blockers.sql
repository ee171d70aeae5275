-- reads: statement_runs
WITH writers AS (
    SELECT *, lower(regexp_extract(
        regexp_extract_all(query_text, '(?i:update|delete[[:space:]]+from|(?:merge|insert)[[:space:]]+into)[[:space:]]+([\w.]+)', 1)[1],
        '(\w*\.)?\w*$')) AS target_table
    FROM statement_runs
), pairs AS (
    SELECT own.query_id, other.query_id AS holder_query_id, other.user_name AS holder_user, other.start_us AS holder_start,
           least(own.end_us, other.end_us) - greatest(own.start_us, other.start_us) AS overlap
    FROM writers own JOIN writers other ON own.target_table = other.target_table AND own.query_id <> other.query_id
    WHERE own.transaction_blocked_time > 5000 AND overlap > 0
), holders AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS rivals FROM pairs
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY overlap DESC, holder_start, holder_query_id) = 1
)
SELECT query_id, start_time, user_name, target_table, transaction_blocked_time AS blocked_ms,
       coalesce(rivals, 0) AS rival_count, holder_query_id, holder_user, overlap / 1e6 AS overlap_seconds
FROM writers LEFT JOIN holders USING (query_id)
WHERE transaction_blocked_time > 5000
