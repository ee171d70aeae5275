-- reads: holdings_valuation
SELECT * REPLACE (coalesce(num_accounts, 0) AS num_accounts, coalesce(num_positions, 0) AS num_positions,
                  coalesce(current_aum_eur, 0) AS current_aum_eur)
FROM (
    SELECT f.ref_code AS fund_id, f.ref_name AS fund_name, f.isin, f.fund_type, f.asset_class, f.ter_bps * 0.01 AS ter_pct,
           2025 - year(f.inception_date) AS fund_age_years, b.ref_name AS benchmark_name, f.fund_currency, f.is_active,
           md5(array_to_string(list_transform([f.ref_name, f.fund_type, f.asset_class, f.ter_bps::VARCHAR,
                                               f.is_active::VARCHAR], lambda v: coalesce(v, '__NULL__')), '||')) AS row_hash
    FROM reference_data f
    LEFT JOIN reference_data b ON b.ref_kind = 'BENCHMARK' AND b.source_system = 'GLOBAL' AND b.ref_code = f.benchmark_id
    WHERE f.ref_kind = 'FUND' AND f.source_system = 'GLOBAL'
) FULL JOIN (
    SELECT fund_id, count(DISTINCT account_id) AS num_accounts, count(*) AS num_positions,
           sum(market_value_eur) AS current_aum_eur
    FROM holdings_valuation WHERE holding_date = (SELECT max(holding_date) FROM holdings) GROUP BY 1
) USING (fund_id)
