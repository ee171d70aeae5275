-- reads: holdings_valuation
SELECT account_id, count(*) AS priced_days, min(holding_date) AS first_day, max(holding_date) AS last_day,
       product(1 + weighted / 100) AS weighted_growth, product(1 + plain / 100) AS simple_growth
FROM (
    SELECT account_id, holding_date, avg(daily_return_pct) AS plain,
           sum(daily_return_pct * market_value_eur)::DOUBLE / sum(market_value_eur) AS weighted
    FROM holdings_valuation
    WHERE daily_return_pct IS NOT NULL AND market_value_eur > 0
    GROUP BY 1, 2
)
GROUP BY 1
