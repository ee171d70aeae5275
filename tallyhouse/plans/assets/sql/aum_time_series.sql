-- reads: holdings_valuation, account_dimension
SELECT * EXCLUDE (previous), daily_aum_eur - previous AS aum_change_eur,
       if(previous > 0,
          sign(aum_change_eur) * (((abs(aum_change_eur) * 200000000)::HUGEINT // (previous * 100)::HUGEINT + 1) // 2),
          0)::DECIMAL(34, 0) * 0.0001 AS aum_change_pct
FROM (
    SELECT client_id, mandate_type, asset_class, holding_date, strftime(holding_date, '%Y-%m') AS year_month,
           dayofweek(holding_date) AS day_of_week, day(holding_date + 1) = 1 AS is_month_end,
           sum(market_value_eur) AS daily_aum_eur, sum(cost_value_eur) AS daily_cost_eur, count(*) AS daily_positions,
           lag(sum(market_value_eur)) OVER (PARTITION BY client_id, mandate_type, asset_class ORDER BY holding_date)
               AS previous
    FROM holdings_valuation LEFT JOIN account_dimension USING (account_id)
    GROUP BY 1, 2, 3, 4
)
