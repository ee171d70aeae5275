SELECT source_system, customer_num_sk, update_ts AS valid_from,
       lead(update_ts) OVER (PARTITION BY source_system, customer_num_sk ORDER BY update_ts) AS valid_to,
       extract_date AS captured_on, customer_name, customer_type, customer_country, customer_classification
FROM customer_master c
WHERE update_ts IS NOT NULL AND NOT EXISTS (
    FROM customer_master e
    WHERE e.source_system = c.source_system AND e.customer_num_sk = c.customer_num_sk
      AND e.extract_date < c.extract_date AND e.update_ts >= c.update_ts)
