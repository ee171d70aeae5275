-- reads: staged_orders, staged_invoices, staged_payments
SELECT o.order_key, coalesce(i.invoice_key, 'NOT_INVOICED') AS invoice_key,
       coalesce(p.payment_key, 'NOT_PAID') AS payment_key,
       o.source_system, customer_id, customer_name, customer_type, customer_country,
       order_date, invoice_date, due_date, payment_date, order_amount, invoice_amount, payment_amount, bank_name,
       (invoice_date - order_date)::INT AS days_order_to_invoice,
       (payment_date - invoice_date)::INT AS days_invoice_to_payment,
       (payment_date - order_date)::INT AS days_order_to_cash,
       (coalesce(payment_date, DATE '2025-06-26') - due_date)::INT AS days_past_due,
       order_amount::DECIMAL(38, 2) - coalesce(invoice_amount, 0) AS unbilled_amount,
       invoice_amount::DECIMAL(38, 2) - coalesce(payment_amount, 0) AS outstanding_amount,
       CASE WHEN i.invoice_key IS NULL THEN 'NOT_INVOICED' WHEN p.payment_key IS NULL THEN 'NOT_PAID'
            WHEN cleared_flag THEN 'CLOSED' ELSE 'OPEN' END AS reconciliation_status,
       CASE WHEN payment_date <= due_date THEN 'ON_TIME' WHEN payment_date > due_date THEN 'LATE'
            WHEN payment_date IS NULL AND due_date < DATE '2025-06-26' THEN 'OVERDUE' ELSE 'CURRENT'
       END AS payment_timing
FROM staged_orders o
LEFT JOIN staged_invoices i ON i.order_key = o.order_key
LEFT JOIN staged_payments p ON p.invoice_key = i.invoice_key
