-- reads: task_run_history, change_stream_staleness
WITH tasks AS (
    SELECT task_name, max(scheduled_time) AS latest, count(*) FILTER (run_status IN ('FAILED', 'ERROR')) AS failures,
           avg(duration_seconds) AS took
    FROM task_run_history WHERE scheduled_time::DATE BETWEEN '2025-06-19' AND '2025-06-26' GROUP BY 1
)
SELECT 'TASK_FAILURE' AS alert_type, task_name AS entity, latest AS observed_at, NULL::TEXT AS record_id,
       failures AS metric_value, if(failures > 5, 'CRITICAL', if(failures > 2, 'HIGH', 'MEDIUM')) AS severity
FROM tasks WHERE failures > 0
UNION ALL
SELECT 'SLOW_TASK', task_name, latest, NULL, took, if(took > 600, 'HIGH', 'MEDIUM') FROM tasks WHERE took > 300
UNION ALL
SELECT if(is_stale, 'STALE_STREAM', 'STREAM_WARNING'), stream_name, NULL, stream_id::TEXT,
       if(is_stale, 0, coalesce(hours_until_stale, 0)) AS hours_left, if(is_stale, 'CRITICAL', 'HIGH')
FROM change_stream_staleness WHERE hours_left < 24
