-- reads: o2c_events
SELECT event_type, event_date, count(*) AS event_count, count(DISTINCT (source_system, entity_id)) AS unique_entities,
       count(DISTINCT (source_system, customer_id)) FILTER (customer_id IS NOT NULL) AS unique_customers,
       sum(event_amount) AS total_amount,
       (sum(count(*)) OVER (PARTITION BY event_type ORDER BY event_date))::BIGINT AS cumulative_events
FROM o2c_events
GROUP BY 1, 2
