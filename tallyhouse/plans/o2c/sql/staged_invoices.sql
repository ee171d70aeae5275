SELECT i.source_system, invoice_id, invoice_line,
       i.source_system || '|' || invoice_id || '|' || invoice_line AS invoice_key,
       i.source_system || '|' || order_id || '|' || order_line AS order_key,
       invoice_date, posting_date, invoice_amount_lcl AS invoice_amount, invoice_status, payment_terms_code,
       ref_name AS payment_terms_name, payment_terms_days, invoice_date + coalesce(payment_terms_days, 30) AS due_date
FROM (SELECT DISTINCT * FROM invoices WHERE invoice_date >= DATE '2023-06-26') i
LEFT JOIN reference_data t
    ON t.ref_kind = 'TERMS' AND t.source_system = i.source_system AND t.ref_code = i.payment_terms_code
