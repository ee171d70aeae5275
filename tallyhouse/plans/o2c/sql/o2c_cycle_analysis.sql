-- reads: o2c_reconciliation
SELECT order_key, invoice_key, payment_key, source_system, customer_id, order_amount, invoice_amount, payment_amount,
       days_order_to_invoice, days_invoice_to_payment, days_order_to_cash, days_past_due, payment_timing,
       CASE WHEN days_order_to_cash <= 30 THEN 'EXCELLENT' WHEN days_order_to_cash <= 60 THEN 'GOOD'
            WHEN days_order_to_cash <= 90 THEN 'FAIR' ELSE 'POOR' END AS cycle_time_rating,
       CASE WHEN days_past_due <= 0 THEN 'CURRENT' WHEN days_past_due <= 30 THEN 'DELINQUENT_1_30'
            WHEN days_past_due <= 60 THEN 'DELINQUENT_31_60' WHEN days_past_due <= 90 THEN 'DELINQUENT_61_90'
            ELSE 'DELINQUENT_90_PLUS' END AS aging_bucket
FROM o2c_reconciliation
WHERE reconciliation_status = 'CLOSED'
