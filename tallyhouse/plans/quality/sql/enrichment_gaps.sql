-- reads: staged_orders, staged_invoices, staged_payments
SELECT attribute, source_system, count(*) AS staged_rows, staged_rows - count(found) AS missing_rows,
       100 * missing_rows / staged_rows AS missing_pct
FROM (
    SELECT 'customer_name' AS attribute, source_system, customer_name AS found FROM staged_orders
    UNION ALL SELECT 'payment_terms_name', source_system, payment_terms_name FROM staged_invoices
    UNION ALL SELECT 'bank_name', source_system, bank_name FROM staged_payments
)
GROUP BY 1, 2
