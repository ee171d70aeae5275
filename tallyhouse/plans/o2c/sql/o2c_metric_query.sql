-- reads: o2c_reconciliation
SELECT customer_country, payment_timing, sum(order_amount) AS total_revenue, avg(order_amount) AS avg_order_value,
       sum(outstanding_amount) AS total_ar_outstanding, sum(unbilled_amount) AS total_unbilled,
       count(DISTINCT order_key) AS total_orders, count(DISTINCT invoice_key) AS total_invoices,
       count(DISTINCT payment_key) AS total_payments,
       avg(days_order_to_cash) AS avg_dso, quantile_cont(days_order_to_cash, 0.5) AS median_dso,
       avg(days_order_to_invoice) AS avg_days_to_invoice, avg(days_invoice_to_payment) AS avg_days_to_payment,
       count(*) AS record_count, count(DISTINCT customer_name) AS distinct_customers
FROM o2c_reconciliation
WHERE customer_type = 'E'
GROUP BY 1, 2
