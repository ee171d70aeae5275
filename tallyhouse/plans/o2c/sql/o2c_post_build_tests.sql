-- reads: o2c_reconciliation
SELECT *, if(failures = 0, 'PASS', severity) AS status
FROM (
    SELECT 'order_system_accepted' AS test_name, 'ERROR' AS severity, count(*) AS tested_rows,
           count(*) FILTER (source_system NOT IN ('ERP01', 'ERP02', 'ERP03')) AS failures FROM staged_orders
    UNION ALL SELECT 'order_key_unique', 'ERROR', count(*), count(*) FILTER (sharing > 1)
              FROM (SELECT count(*) OVER (PARTITION BY order_key) AS sharing FROM staged_orders)
    UNION ALL SELECT 'order_amount_filled', 'ERROR', count(*), count(*) - count(order_amount) FROM staged_orders
    UNION ALL SELECT 'invoice_order_filled', 'ERROR', count(*), count(*) - count(order_key) FROM staged_invoices
    UNION ALL SELECT 'invoice_amount_filled', 'ERROR', count(*), count(*) - count(invoice_amount) FROM staged_invoices
    UNION ALL SELECT 'payment_invoice_filled', 'ERROR', count(*), count(*) - count(invoice_key) FROM staged_payments
    UNION ALL SELECT 'payment_cleared_filled', 'ERROR', count(*), count(*) - count(cleared_flag) FROM staged_payments
    UNION ALL SELECT 'customer_type_accepted', 'WARN', count(*), count(*) FILTER (customer_type NOT IN ('E', 'I'))
              FROM staged_orders
    UNION ALL SELECT 'order_amount_range', 'WARN', count(*), count(*) FILTER (order_amount NOT BETWEEN 0 AND 10000000)
              FROM staged_orders
    UNION ALL SELECT 'invoice_amount_range', 'WARN', count(*),
                     count(*) FILTER (invoice_amount NOT BETWEEN 0 AND 10000000) FROM staged_invoices
    UNION ALL SELECT 'payment_amount_range', 'WARN', count(*),
                     count(*) FILTER (payment_amount NOT BETWEEN 0 AND 10000000) FROM staged_payments
    UNION ALL SELECT 'days_to_cash_range', 'WARN', count(*),
                     count(*) FILTER (days_order_to_cash NOT BETWEEN 0 AND 1000) FROM o2c_reconciliation
    UNION ALL SELECT 'outstanding_range', 'WARN', count(*),
                     count(*) FILTER (outstanding_amount NOT BETWEEN -1000 AND 100000000) FROM o2c_reconciliation
)
