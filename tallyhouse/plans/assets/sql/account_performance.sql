-- reads: holdings_valuation, transaction_flows
WITH days AS (
    SELECT account_id, holding_date, sum(market_value_eur) AS aum, sum(cost_value_eur) AS cost
    FROM holdings_valuation GROUP BY 1, 2
), periods AS (
    SELECT account_id, min(holding_date) AS period_start, max(holding_date) AS period_end,
           period_end - period_start AS period_days, first(aum ORDER BY holding_date) AS opening_aum_eur,
           last(aum ORDER BY holding_date) AS closing_aum_eur, avg(aum) AS avg_aum_eur,
           last(aum - cost ORDER BY holding_date) AS total_unrealized_pnl_eur
    FROM days GROUP BY 1
), activity AS (
    SELECT account_id, sum(net_flow_amount::DECIMAL(38, 2) * fx_rate_to_eur) AS flows,
           sum(net_amount_eur) FILTER (transaction_type = 'DIVIDEND') AS dividends,
           sum(abs(net_amount_eur)) FILTER (transaction_type = 'FEE') AS fees,
           count(*) FILTER (transaction_type IN ('BUY', 'SELL')) AS trades
    FROM transaction_flows GROUP BY 1
)
SELECT account_id, client_id, periods.* EXCLUDE (account_id),
       if(opening_aum_eur > 0,
          sign(closing_aum_eur - opening_aum_eur)
              * (((abs(closing_aum_eur - opening_aum_eur) * 200000000)::HUGEINT // (opening_aum_eur * 100)::HUGEINT + 1) // 2),
          0)::DECIMAL(34, 0) * 0.0001 AS total_return_pct,
       coalesce(flows, 0) AS total_net_flows_eur, coalesce(dividends, 0) AS total_dividends_eur,
       coalesce(fees, 0) AS total_fees_eur, coalesce(trades, 0) AS total_trades
FROM periods LEFT JOIN activity USING (account_id) LEFT JOIN account_dimension USING (account_id)
