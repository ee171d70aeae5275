-- reads: model_executions
SELECT query_id, start_time::DATE AS run_date, model_name, status, start_time,
       row_number() OVER (PARTITION BY run_date ORDER BY start_time, query_id) AS execution_order,
       date_diff('second', date_trunc('second', min(start_time) OVER (PARTITION BY run_date)),
                 date_trunc('second', start_time)) AS start_offset_seconds,
       count(*) OVER (PARTITION BY run_date ORDER BY start_time DESC) AS builds_remaining
FROM model_executions
