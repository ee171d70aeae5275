-- reads: model_log_entries
SELECT DISTINCT *, if(status = 'SUCCESS', date_diff('microsecond', started_at, ended_at) / 1e6, NULL) AS took,
       if(status = 'SUCCESS', rows_affected, NULL) AS written
FROM model_log_entries
