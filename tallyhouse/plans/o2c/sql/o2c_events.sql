SELECT *, md5(source_system || '|' || entity_id || '|' || event_type) AS event_id
FROM (
    SELECT source_system, 'ORDER_CREATED' AS event_type, order_id AS entity_id, order_line AS line_number,
           order_date AS event_date, order_amount_lcl AS event_amount, order_status AS event_status, customer_id,
           created_date
    FROM sales_orders
    UNION
    SELECT source_system, 'INVOICE_CREATED', invoice_id, invoice_line, invoice_date, invoice_amount_lcl,
           invoice_status, NULL, created_date
    FROM invoices
    UNION
    SELECT source_system, 'PAYMENT_RECEIVED', payment_id, 0, payment_date, payment_amount_lcl, payment_status, NULL,
           created_date
    FROM payments
)
WHERE event_date >= DATE '2023-06-26'
