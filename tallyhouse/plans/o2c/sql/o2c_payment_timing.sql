-- reads: o2c_reconciliation
SELECT reconciliation_status,
       CASE WHEN invoice_key = 'NOT_INVOICED' THEN 'NOT_INVOICED'
            WHEN payment_key <> 'NOT_PAID' AND days_past_due <= -7 THEN 'EARLY'
            WHEN payment_key <> 'NOT_PAID' AND days_past_due <= 0 THEN 'ON_TIME'
            ELSE if(payment_key = 'NOT_PAID', 'UNPAID_', 'LATE_')
                 || CASE WHEN days_past_due <= 0 THEN 'CURRENT' WHEN days_past_due <= 30 THEN '1_30'
                         WHEN days_past_due <= 60 THEN '31_60' WHEN days_past_due <= 90 THEN '61_90' ELSE '90_PLUS' END
       END AS timing_bucket,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(order_amount) AS total_order_amount, sum(outstanding_amount) AS total_outstanding,
       count(*) FILTER (payment_key = 'NOT_PAID' AND days_past_due > 60) AS at_risk_count
FROM o2c_reconciliation
GROUP BY 1, 2
