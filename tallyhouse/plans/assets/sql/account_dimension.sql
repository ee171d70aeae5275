SELECT account_id, md5(account_id || '|' || client_id) AS account_key, client_id, client_name, client_type,
       client_segment, account_name, account_type, mandate_type, base_currency, a.benchmark_id,
       b.ref_name AS benchmark_name, management_fee_bps * 0.01 AS management_fee_pct,
       2025 - year(a.inception_date) AS account_age_years, a.is_active
FROM account_master a
LEFT JOIN reference_data b ON b.ref_kind = 'BENCHMARK' AND b.source_system = 'GLOBAL' AND b.ref_code = a.benchmark_id
WHERE extract_date = (SELECT max(extract_date) FROM account_master)
