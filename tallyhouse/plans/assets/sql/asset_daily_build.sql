-- reads: client_history_snapshot, holdings_as_of, account_performance, aum_time_series, client_overview
SELECT 'holdings_as_of' AS model_name, count(*) AS row_count, sum(market_value_eur) AS amount_total FROM holdings_as_of
UNION ALL SELECT 'client_history_snapshot', count(*), NULL FROM client_history_snapshot
UNION ALL SELECT 'account_dimension', count(*), NULL FROM account_dimension
UNION ALL SELECT 'account_performance', count(*), sum(closing_aum_eur) FROM account_performance
UNION ALL SELECT 'aum_time_series', count(*), sum(daily_aum_eur) FROM aum_time_series
UNION ALL SELECT 'client_overview', count(*), sum(current_aum_eur) FROM client_overview
UNION ALL SELECT 'aum_summary', count(DISTINCT (holding_date, account_id, fund_id)), sum(market_value_eur)
          FROM holdings_valuation
UNION ALL SELECT 'cashflow_summary', count(DISTINCT (transaction_date, account_id, fund_id)),
                 sum(coalesce(abs(net_amount_eur), 0) * CASE flow_direction WHEN 'INFLOW' THEN 1 WHEN 'OUTFLOW' THEN -1
                                                                            ELSE 0 END)
          FROM transaction_flows
UNION ALL SELECT 'client_events', count(*), sum(net_amount_eur) FROM transaction_flows
