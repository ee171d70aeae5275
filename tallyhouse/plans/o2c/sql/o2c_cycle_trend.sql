-- reads: o2c_reconciliation
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_key) AS total_orders,
       avg(days_order_to_cash) AS avg_dso, quantile_cont(days_order_to_cash, 0.5) AS median_dso,
       quantile_cont(days_order_to_cash, 0.9) AS p90_dso
FROM o2c_reconciliation
WHERE reconciliation_status = 'CLOSED'
GROUP BY 1
