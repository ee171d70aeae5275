-- reads: o2c_reconciliation
SELECT period, count(DISTINCT order_key) AS total_orders,
       count(DISTINCT nullif(invoice_key, 'NOT_INVOICED')) AS total_invoices,
       count(DISTINCT nullif(payment_key, 'NOT_PAID')) AS total_payments,
       sum(order_amount) AS total_order_amount, sum(payment_amount) AS total_payment_amount,
       sum(outstanding_amount) AS total_outstanding,
       avg(days_order_to_cash) AS avg_dso, max(days_order_to_cash) AS max_dso,
       quantile_cont(days_order_to_cash, 0.5) AS median_dso, quantile_cont(days_order_to_cash, 0.9) AS p90_dso,
       100 * count(*) FILTER (payment_timing = 'ON_TIME') / nullif(count(payment_date), 0) AS on_time_payment_pct
FROM (VALUES ('ALL', DATE '0001-01-01'), ('LAST_12_MONTHS', DATE '2024-06-26')) periods(period, since)
LEFT JOIN o2c_reconciliation ON order_date >= since
GROUP BY period
