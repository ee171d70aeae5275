-- reads: fund_price_history, euro_rates
SELECT holding_date, account_id, h.fund_id, f.asset_class, currency, quantity, nav_per_unit, daily_return_pct,
       coalesce(x.rate, 1) AS fx_rate_to_eur,
       round(quantity::DECIMAL(38, 6) * coalesce(nav_per_unit, 0) * fx_rate_to_eur, 2) AS market_value_eur,
       cost_value_local::DECIMAL(38, 2) * fx_rate_to_eur AS cost_value_eur
FROM holdings h
LEFT JOIN fund_price_history p ON p.fund_id = h.fund_id AND p.price_date = h.holding_date
LEFT JOIN euro_rates x ON x.instrument = h.currency AND x.rate_date = h.holding_date
LEFT JOIN reference_data f ON f.ref_kind = 'FUND' AND f.source_system = 'GLOBAL' AND f.ref_code = h.fund_id
