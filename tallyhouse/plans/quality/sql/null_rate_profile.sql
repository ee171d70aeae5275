-- reads: o2c_reconciliation
SELECT column_name, total_rows, total_rows - filled AS null_count,
       100 * null_count / nullif(total_rows, 0) AS null_rate_pct,
       CASE WHEN null_count = 0 THEN 'COMPLETE' WHEN null_rate_pct < 1 THEN 'EXCELLENT'
            WHEN null_rate_pct < 5 THEN 'ACCEPTABLE' WHEN null_rate_pct < 20 THEN 'HIGH' ELSE 'CRITICAL'
       END AS quality_status
FROM (
    SELECT count(*) AS total_rows,
           unnest(['customer_name', 'customer_country', 'order_amount', 'invoice_key', 'invoice_amount', 'due_date',
                   'payment_key', 'payment_amount', 'bank_name', 'days_order_to_cash']) AS column_name,
           unnest([count(customer_name), count(customer_country), count(order_amount),
                   count(nullif(invoice_key, 'NOT_INVOICED')), count(invoice_amount), count(due_date),
                   count(nullif(payment_key, 'NOT_PAID')), count(payment_amount), count(bank_name),
                   count(days_order_to_cash)]) AS filled
    FROM o2c_reconciliation
)
