-- reads: o2c_reconciliation
SELECT source_system, customer_id, customer_name, customer_type, customer_country,
       count(DISTINCT order_key) AS total_orders,
       count(DISTINCT nullif(invoice_key, 'NOT_INVOICED')) AS total_invoices,
       count(DISTINCT nullif(payment_key, 'NOT_PAID')) AS total_payments,
       sum(order_amount) AS total_order_amount, sum(invoice_amount) AS total_invoice_amount,
       sum(payment_amount) AS total_payment_amount, sum(outstanding_amount) AS total_outstanding,
       avg(days_order_to_cash) AS avg_dso, quantile_cont(days_order_to_cash, 0.5) AS median_dso,
       max(days_order_to_cash) AS max_dso,
       count(*) FILTER (payment_timing = 'ON_TIME') AS on_time_payments,
       count(*) FILTER (payment_timing = 'LATE') AS late_payments,
       count(*) FILTER (payment_timing = 'OVERDUE') AS overdue_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (20000 * total_invoices + total_orders) // (2 * total_orders) * 0.01 AS billing_rate_pct,
       (20000 * total_payments + total_invoices) // nullif(2 * total_invoices, 0) * 0.01 AS collection_rate_pct,
       (20000 * on_time_payments + total_payments) // nullif(2 * total_payments, 0) * 0.01 AS on_time_payment_pct,
       CASE WHEN avg_dso <= 30 THEN 'EXCELLENT' WHEN avg_dso <= 60 THEN 'GOOD' WHEN avg_dso <= 90 THEN 'FAIR'
            ELSE 'POOR' END AS payment_behavior
FROM o2c_reconciliation
GROUP BY 1, 2, 3, 4, 5
