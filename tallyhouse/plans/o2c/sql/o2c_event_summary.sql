-- reads: o2c_events
SELECT event_type, source_system, count(*) AS event_count, count(DISTINCT entity_id) AS unique_entities,
       count(DISTINCT customer_id) AS unique_customers, sum(event_amount) AS total_amount, avg(event_amount) AS avg_amount,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date, count(DISTINCT event_date) AS active_days
FROM o2c_events
GROUP BY 1, 2
