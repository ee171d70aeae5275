-- reads: o2c_reconciliation
SELECT reconciliation_status, payment_timing, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(order_amount) AS total_order_amount, sum(outstanding_amount) AS total_outstanding,
       avg(days_past_due) AS avg_days_past_due
FROM o2c_reconciliation
GROUP BY 1, 2
