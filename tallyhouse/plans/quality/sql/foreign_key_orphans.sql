-- reads: customer_dimension
WITH children AS (
    SELECT 'order_customer' AS relationship, source_system, customer_id AS id, 0::BIGINT AS line FROM sales_orders
    UNION ALL SELECT 'invoice_order', source_system, order_id, order_line FROM invoices
    UNION ALL SELECT 'invoice_terms', source_system, payment_terms_code, 0 FROM invoices
    UNION ALL SELECT 'payment_invoice', source_system, invoice_id, invoice_line FROM payments
    UNION ALL SELECT 'payment_bank', source_system, bank_account_id, 0 FROM payments
), parents AS (
    SELECT 'order_customer' AS relationship, source_system, customer_num_sk AS id, 0::BIGINT AS line
    FROM customer_dimension
    UNION SELECT 'invoice_order', source_system, order_id, order_line FROM sales_orders
    UNION SELECT 'invoice_terms', source_system, ref_code, 0 FROM reference_data WHERE ref_kind = 'TERMS'
    UNION SELECT 'payment_invoice', source_system, invoice_id, invoice_line FROM invoices
    UNION SELECT 'payment_bank', source_system, ref_code, 0 FROM reference_data WHERE ref_kind = 'BANK'
), checked AS (
    SELECT c.*, c.id IS NULL OR c.line IS NULL AS incomplete, NOT incomplete AND p.id IS NULL AS orphan
    FROM children c LEFT JOIN parents p USING (relationship, source_system, id, line)
)
SELECT relationship, source_system, count(*) AS child_rows, count(*) FILTER (incomplete) AS null_rows,
       count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT (id, line)) FILTER (orphan) AS orphan_keys,
       100 * orphan_rows / child_rows AS orphan_pct, if(orphan_rows > 0, 'ORPHANS', 'VALID') AS fk_status
FROM checked
GROUP BY 1, 2
