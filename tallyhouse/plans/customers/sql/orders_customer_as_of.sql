-- reads: customer_history_snapshot
SELECT o.source_system, order_id, order_line, order_date, customer_id, order_amount_lcl,
       valid_from, customer_name, customer_country, customer_classification, record_status
FROM (SELECT DISTINCT * FROM sales_orders) o
LEFT JOIN customer_history_snapshot h
    ON h.source_system = o.source_system AND h.customer_num_sk = o.customer_id
   AND h.valid_from <= o.order_date AND (h.valid_to IS NULL OR h.valid_to > o.order_date)
