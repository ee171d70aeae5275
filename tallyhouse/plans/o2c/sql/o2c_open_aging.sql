-- reads: o2c_reconciliation
SELECT ['CURRENT', 'DELINQUENT_1_30', 'DELINQUENT_31_60', 'DELINQUENT_61_90', 'DELINQUENT_90_PLUS']
           [1 + least(4, (greatest(days_past_due, 0) + 29) // 30)] AS aging_bucket,
       count(*) AS row_count, sum(outstanding_amount) AS total_outstanding, avg(outstanding_amount) AS avg_outstanding
FROM (
    SELECT max(days_past_due) FILTER (reconciliation_status <> 'CLOSED') AS days_past_due,
           any_value(invoice_amount) - coalesce(sum(payment_amount), 0) AS outstanding_amount
    FROM o2c_reconciliation WHERE invoice_key <> 'NOT_INVOICED'
    GROUP BY invoice_key HAVING bool_or(reconciliation_status <> 'CLOSED')
)
GROUP BY 1
