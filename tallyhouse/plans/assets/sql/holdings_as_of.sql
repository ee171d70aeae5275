-- reads: holdings_valuation, account_dimension
SELECT requested_date, holding_date, account_id, client_id, client_name, mandate_type, fund_id, quantity,
       market_value_eur, round(cost, 2) AS cost_value_eur, round(profit, 2) AS unrealized_pnl_eur,
       if(cost > 0,
          sign(profit) * (((abs(profit) * 10000000000)::HUGEINT * 2000000 // (cost * 10000000000)::HUGEINT + 1) // 2),
          0)::DECIMAL(34, 0) * 0.0001 AS unrealized_pnl_pct
FROM (
    SELECT requested_date, (SELECT max(h.holding_date) FROM holdings h WHERE h.holding_date <= requested_date) AS holding_date
    FROM (VALUES (DATE '2025-05-31'), (DATE '2025-06-26')) requests(requested_date)
)
JOIN (SELECT *, cost_value_eur AS cost, market_value_eur - cost AS profit FROM holdings_valuation) USING (holding_date)
LEFT JOIN account_dimension USING (account_id)
