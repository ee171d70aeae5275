-- reads: layer_reconciliation, null_rate_profile, key_integrity
SELECT *, 0.3 * completeness_score + 0.3 * reconciliation_score + 0.2 * null_score + 0.2 * key_score AS overall_score,
       CASE WHEN round(overall_score, 1) >= 95 THEN 'A' WHEN round(overall_score, 1) >= 90 THEN 'B'
            WHEN round(overall_score, 1) >= 80 THEN 'C' ELSE 'D' END AS grade
FROM (
    SELECT avg(if(customer_name IS NULL, 0, 100)) AS customer_pct, avg(if(invoice_date IS NULL, 0, 100)) AS invoiced_pct,
           avg(if(payment_date IS NULL, 0, 100)) AS paid_pct, avg(if(days_order_to_cash IS NULL, 0, 100)) AS dso_pct,
           0.4 * customer_pct + 0.3 * invoiced_pct + 0.2 * paid_pct + 0.1 * dso_pct AS completeness_score,
           (SELECT avg(if(consistency_status = 'MATCHED', 100, 0)) FROM layer_reconciliation) AS reconciliation_score,
           (SELECT avg(if(quality_status IN ('HIGH', 'CRITICAL'), 0, 100)) FROM null_rate_profile) AS null_score,
           (SELECT avg(if(key_status = 'VALID', 100, 0)) FROM key_integrity) AS key_score
    FROM o2c_reconciliation
)
