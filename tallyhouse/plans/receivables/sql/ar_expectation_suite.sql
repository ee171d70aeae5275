-- reads: ar_aging_build
SELECT test_name, severity, observed, if(observed NOT BETWEEN low AND high, severity, 'PASS') AS status
FROM (
    SELECT 'customer_filled' AS test_name, 'ERROR' AS severity, 0 AS low, 0 AS high,
           (count(*) - count(customer_number))::DOUBLE AS observed FROM ar_aging_build
    UNION ALL SELECT 'amount_filled', 'ERROR', 0, 0, count(*) - count(amt_usd_me) FROM ar_aging_build
    UNION ALL SELECT 'due_date_filled', 'ERROR', 0, 0, count(*) - count(due_date) FROM ar_aging_build
    UNION ALL SELECT 'amount_range', 'ERROR', 0, 0, count(*) FROM ar_aging_build
              WHERE amt_usd_me NOT BETWEEN 0 AND 10000000
    UNION ALL SELECT 'key_unique', 'ERROR', 0, 0, count(*) FROM (
              SELECT 1 FROM ar_aging_build GROUP BY source_system, company_code, document_number, document_line
              HAVING count(*) > 1)
    UNION ALL SELECT 'days_late_range', 'WARN', 0, 0, count(*) FROM ar_aging_build
              WHERE days_late NOT BETWEEN -365 AND 1825
    UNION ALL SELECT 'split_adds_up', 'WARN', 0, 0, count(*) FROM ar_aging_build
              WHERE abs(current_amt + past_due_amt - amt_usd_me) > 0.005
    UNION ALL SELECT 'amount_mean', 'WARN', 100, 100000, avg(amt_usd_me) FROM ar_aging_build
    UNION ALL SELECT 'row_count', 'WARN', 1000, 10000000, count(*) FROM ar_aging_build
    UNION ALL SELECT 'customer_name_filled', 'WARN', 0, 5, count(*) - count(customer_name) FROM customer_dimension
    UNION ALL SELECT 'customer_type_count', 'ERROR', 2, 2, count(DISTINCT customer_type) FROM customer_dimension
)
