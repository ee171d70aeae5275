-- reads: holdings_valuation, transaction_flows
WITH assets AS (
    SELECT client_id, sum(market_value_eur) AS current_aum_eur, sum(cost_value_eur) AS current_cost_eur,
           current_aum_eur - current_cost_eur AS current_pnl_eur,
           count(DISTINCT account_id) AS num_accounts, count(DISTINCT fund_id) AS num_funds,
           count(DISTINCT mandate_type) AS num_mandate_types, count(DISTINCT asset_class) AS num_asset_classes
    FROM holdings_valuation LEFT JOIN account_dimension USING (account_id)
    WHERE holding_date = (SELECT max(holding_date) FROM holdings)
    GROUP BY 1
), activity AS (
    SELECT client_id, sum(abs(net_amount_eur)) FILTER (flow_direction = 'INFLOW') AS inflows,
           sum(abs(net_amount_eur)) FILTER (flow_direction = 'OUTFLOW') AS outflows,
           sum(net_amount_eur) FILTER (flow_direction = 'INCOME') AS dividends,
           sum(abs(net_amount_eur)) FILTER (flow_direction = 'COST') AS fees,
           count(*) AS transactions, count(*) FILTER (transaction_type IN ('BUY', 'SELL')) AS trades
    FROM transaction_flows GROUP BY 1
)
SELECT assets.*, coalesce(inflows, 0) AS total_inflows_eur, coalesce(outflows, 0) AS total_outflows_eur,
       total_inflows_eur - total_outflows_eur AS total_net_flows_eur, coalesce(dividends, 0) AS total_dividends_eur,
       coalesce(fees, 0) AS total_fees_eur, coalesce(transactions, 0) AS total_transactions,
       coalesce(trades, 0) AS total_trades,
       CASE WHEN current_aum_eur >= 100000000 THEN 'TIER_1' WHEN current_aum_eur >= 10000000 THEN 'TIER_2'
            WHEN current_aum_eur >= 1000000 THEN 'TIER_3' ELSE 'TIER_4' END AS client_tier
FROM assets LEFT JOIN activity USING (client_id)
