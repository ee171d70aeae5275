-- reads: o2c_reconciliation
SELECT source_system, date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_key) AS total_orders,
       count(DISTINCT nullif(invoice_key, 'NOT_INVOICED')) AS total_invoices,
       count(DISTINCT nullif(payment_key, 'NOT_PAID')) AS total_payments,
       sum(order_amount) AS total_order_amount, sum(invoice_amount) AS total_invoice_amount,
       sum(payment_amount) AS total_payment_amount, sum(outstanding_amount) AS total_outstanding,
       avg(days_order_to_invoice) AS avg_days_to_invoice, avg(days_invoice_to_payment) AS avg_days_to_payment,
       avg(days_order_to_cash) AS avg_dso, quantile_cont(days_order_to_cash, 0.5) AS median_dso,
       quantile_cont(days_order_to_cash, 0.9) AS p90_dso,
       (20000 * total_invoices + total_orders) // (2 * total_orders) * 0.01 AS billing_rate_pct,
       (20000 * total_payments + total_invoices) // nullif(2 * total_invoices, 0) * 0.01 AS collection_rate_pct,
       (20000 * count(*) FILTER (payment_timing = 'ON_TIME') + total_payments) // nullif(2 * total_payments, 0) * 0.01
           AS on_time_payment_pct
FROM o2c_reconciliation
GROUP BY 1, 2
