-- reads: o2c_reconciliation
WITH delivered AS (
    SELECT 'orders' AS entity, count(*) AS source_rows, sum(order_amount_lcl) AS delivered_amount FROM sales_orders
    UNION ALL SELECT 'invoices', count(*), sum(invoice_amount_lcl) FROM invoices
    UNION ALL SELECT 'payments', count(*), sum(payment_amount_lcl) FROM payments
), staged AS (
    SELECT 'orders' AS entity, order_amount AS amount, order_key IN (SELECT order_key FROM o2c_reconciliation) AS reached
    FROM staged_orders
    UNION ALL SELECT 'invoices', invoice_amount, invoice_key IN (SELECT invoice_key FROM o2c_reconciliation)
              FROM staged_invoices
    UNION ALL SELECT 'payments', payment_amount, payment_key IN (SELECT payment_key FROM o2c_reconciliation)
              FROM staged_payments
)
SELECT entity, source_rows, count(reached) AS staging_rows, count(*) FILTER (reached) AS mart_rows,
       coalesce(delivered_amount, 0) AS source_amount, coalesce(sum(amount), 0) AS staging_amount,
       coalesce(sum(amount) FILTER (reached), 0) AS mart_amount, staging_rows - source_rows AS row_variance,
       100 * row_variance / nullif(source_rows, 0) AS variance_pct,
       100 * mart_rows / nullif(source_rows, 0) AS completeness_pct,
       CASE WHEN row_variance = 0 THEN 'MATCHED' WHEN abs(variance_pct) < 1 THEN 'MINOR'
            WHEN abs(variance_pct) < 5 THEN 'MODERATE' ELSE 'SIGNIFICANT' END AS consistency_status
FROM delivered LEFT JOIN staged USING (entity)
GROUP BY entity, source_rows, delivered_amount
