-- reads: warehouse_scaling_events
SELECT warehouse_name, event_time::DATE AS event_date, count(*) FILTER (event_name = 'SCALE_UP') AS scale_up_events,
       count(*) FILTER (event_name = 'SCALE_DOWN') AS scale_down_events,
       count(*) FILTER (event_name = 'SUSPEND') AS suspend_events, count(*) FILTER (event_name = 'RESUME') AS resume_events,
       count(*) FILTER (event_reason = 'QUERY_QUEUED') AS caused_by_queues
FROM warehouse_scaling_events GROUP BY 1, 2
