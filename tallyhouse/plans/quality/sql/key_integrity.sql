-- reads: o2c_reconciliation
WITH keys AS (
    SELECT table_name, parts, list_count(parts) = len(parts) AS filled, count(*) AS n
    FROM (
        SELECT 'sales_orders' AS table_name, [source_system, order_id, order_line::VARCHAR] AS parts FROM sales_orders
        UNION ALL SELECT 'invoices', [source_system, invoice_id, invoice_line::VARCHAR] FROM invoices
        UNION ALL SELECT 'payments', [source_system, payment_id] FROM payments
        UNION ALL SELECT 'receivables', [source_system, company_code, accounting_doc, account_doc_line_item, fiscal_year]
                  FROM receivables
        UNION ALL SELECT 'fund_transactions', [transaction_id] FROM fund_transactions
        UNION ALL SELECT 'o2c_reconciliation', [order_key, invoice_key, payment_key] FROM o2c_reconciliation
        UNION ALL SELECT 'customer_dimension', [duns_number] FROM customer_dimension
    )
    GROUP BY 1, 2
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (filled) AS unique_keys, count(*) FILTER (filled AND n > 1) AS duplicate_groups,
       coalesce(sum(n) FILTER (filled AND n > 1), 0)::BIGINT AS duplicate_rows,
       coalesce(max(n) FILTER (filled), 0) AS max_rows_per_key,
       CASE WHEN null_key_rows > 0 THEN 'NULL_KEYS' WHEN duplicate_groups > 0 THEN 'DUPLICATES' ELSE 'VALID'
       END AS key_status
FROM (SELECT unnest(['sales_orders', 'invoices', 'payments', 'receivables', 'fund_transactions', 'o2c_reconciliation',
                     'customer_dimension']) AS table_name)
LEFT JOIN keys USING (table_name)
GROUP BY 1
