-- reads: o2c_reconciliation
SELECT source_system, date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders_without_invoice,
       sum(order_amount) AS unbilled_amount
FROM o2c_reconciliation
WHERE invoice_date IS NULL
GROUP BY 1, 2
