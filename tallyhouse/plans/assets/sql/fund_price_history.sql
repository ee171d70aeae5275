SELECT instrument AS fund_id, rate_date AS price_date,
       md5(instrument || '|' || strftime(rate_date, '%Y%m%d')) AS nav_key, rate AS nav_per_unit, daily_return_pct,
       f.ref_name AS fund_name, f.isin, f.fund_type, f.asset_class, f.ter_bps * 0.01 AS ter_pct,
       2025 - year(f.inception_date) AS fund_age_years, b.ref_name AS benchmark_name
FROM market_rates
LEFT JOIN reference_data f ON f.ref_kind = 'FUND' AND f.source_system = 'GLOBAL' AND f.ref_code = instrument
LEFT JOIN reference_data b ON b.ref_kind = 'BENCHMARK' AND b.source_system = 'GLOBAL' AND b.ref_code = f.benchmark_id
WHERE rate_type = 'NAV'
QUALIFY row_number() OVER (
    PARTITION BY instrument, rate_date ORDER BY created_ts DESC NULLS LAST, rate DESC, daily_return_pct DESC NULLS LAST
) = 1
