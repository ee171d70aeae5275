-- reads: customer_history_snapshot, o2c_cycle_analysis, o2c_customer_summary, o2c_period_summary, o2c_events
SELECT 'staged_orders' AS model_name, count(*) AS row_count, sum(order_amount) AS amount_total FROM staged_orders
UNION ALL SELECT 'staged_invoices', count(*), sum(invoice_amount) FROM staged_invoices
UNION ALL SELECT 'staged_payments', count(*), sum(payment_amount) FROM staged_payments
UNION ALL SELECT 'customer_history_snapshot', count(*), NULL FROM customer_history_snapshot
UNION ALL SELECT 'o2c_reconciliation', count(*), sum(order_amount) FROM o2c_reconciliation
UNION ALL SELECT 'o2c_cycle_analysis', count(*), sum(order_amount) FROM o2c_cycle_analysis
UNION ALL SELECT 'o2c_customer_summary', count(*), sum(total_order_amount) FROM o2c_customer_summary
UNION ALL SELECT 'o2c_period_summary', count(*), sum(total_order_amount) FROM o2c_period_summary
UNION ALL SELECT 'o2c_events', count(*), sum(event_amount) FROM o2c_events
