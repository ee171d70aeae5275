-- reads: fund_price_history, euro_rates
SELECT holding_date, account_id, h.fund_id, quantity, currency, market_value_local,
       round(quantity::DECIMAL(38, 6) * coalesce(nav_per_unit, 0) * coalesce(rate, 1), 2) AS market_value_eur
FROM holdings h
LEFT JOIN fund_price_history p ON p.fund_id = h.fund_id AND price_date = holding_date
LEFT JOIN euro_rates ON instrument = currency AND rate_date = holding_date
QUALIFY rank() OVER (ORDER BY holding_date DESC) = 1
