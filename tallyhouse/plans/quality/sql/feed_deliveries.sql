SELECT 'sales_orders' AS table_name, source_system, created_date AS loaded FROM sales_orders
UNION ALL SELECT 'invoices', source_system, created_date FROM invoices
UNION ALL SELECT 'payments', source_system, created_date FROM payments
UNION ALL SELECT 'receivables', source_system, load_ts FROM receivables
UNION ALL SELECT 'customer_master', source_system, load_ts FROM customer_master
