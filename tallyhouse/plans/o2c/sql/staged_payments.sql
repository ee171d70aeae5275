SELECT p.source_system, payment_id, p.source_system || '|' || payment_id AS payment_key,
       p.source_system || '|' || invoice_id || '|' || coalesce(invoice_line, 0) AS invoice_key,
       payment_date, clearing_date, payment_amount_lcl AS payment_amount, payment_status, cleared_flag,
       bank_account_id, ref_name AS bank_name, bank_country, bank_account_type
FROM (SELECT DISTINCT * FROM payments WHERE payment_date >= DATE '2023-06-26') p
LEFT JOIN reference_data b
    ON b.ref_kind = 'BANK' AND b.source_system = p.source_system AND b.ref_code = p.bank_account_id
