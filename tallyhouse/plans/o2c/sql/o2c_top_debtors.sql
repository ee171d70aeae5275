-- reads: o2c_reconciliation
SELECT row_number() OVER (ORDER BY sum(outstanding_amount) DESC, customer_name, customer_type, customer_country)
           AS debtor_rank,
       customer_name, customer_type, customer_country, count(DISTINCT order_key) AS open_orders,
       sum(outstanding_amount) AS total_outstanding,
       avg(days_past_due) AS avg_days_past_due, max(days_past_due) AS max_days_past_due,
       CASE WHEN max_days_past_due > 90 THEN 'HIGH_RISK' WHEN max_days_past_due > 60 THEN 'MEDIUM_RISK'
            WHEN max_days_past_due > 30 THEN 'LOW_RISK' ELSE 'CURRENT' END AS risk_status
FROM o2c_reconciliation
WHERE reconciliation_status IN ('NOT_PAID', 'OPEN') AND outstanding_amount > 0
GROUP BY 2, 3, 4
QUALIFY debtor_rank <= 15
