-- reads: account_dimension, euro_rates
SELECT transaction_id, transaction_date, account_id, client_id, account_name, fund_id, f.ref_name AS fund_name,
       transaction_type,
       CASE transaction_type WHEN 'BUY' THEN 'INFLOW' WHEN 'TRANSFER_IN' THEN 'INFLOW' WHEN 'SELL' THEN 'OUTFLOW'
            WHEN 'TRANSFER_OUT' THEN 'OUTFLOW' WHEN 'DIVIDEND' THEN 'INCOME' WHEN 'FEE' THEN 'COST' ELSE 'OTHER'
       END AS flow_direction,
       currency, net_amount,
       CASE flow_direction WHEN 'INFLOW' THEN abs(net_amount) WHEN 'OUTFLOW' THEN -abs(net_amount) ELSE 0
       END AS net_flow_amount,
       coalesce(x.rate, 1) AS fx_rate_to_eur, round(net_amount::DECIMAL(38, 2) * fx_rate_to_eur, 2) AS net_amount_eur
FROM (SELECT DISTINCT * FROM fund_transactions) t
LEFT JOIN account_dimension USING (account_id)
LEFT JOIN euro_rates x ON x.instrument = t.currency AND x.rate_date = t.transaction_date
LEFT JOIN reference_data f ON f.ref_kind = 'FUND' AND f.source_system = 'GLOBAL' AND f.ref_code = t.fund_id
