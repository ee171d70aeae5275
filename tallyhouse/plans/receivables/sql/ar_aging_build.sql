-- reads: ar_open_items, customer_dimension
SELECT DATE '2025-06-26' AS snapshot_date, i.source_system, company_code, document_number, document_line,
       document_year, customer_number, customer_sk, customer_name,
       if(is_internal, 'INTERNAL', 'EXTERNAL') AS customer_type_flag, amt_usd_me, posting_date, due_date,
       (snapshot_date - due_date)::INT AS days_late,
       CASE WHEN days_late <= 0 THEN 'CURRENT'
            WHEN days_late <= 180 THEN ((days_late - 1) // 30 * 30 + 1) || '-' || ((days_late + 29) // 30 * 30)
            WHEN days_late <= 360 THEN '181-360' ELSE '361+' END AS aging_bucket,
       if(days_late > 0, 'YES', 'NO') AS past_due_flag,
       if(days_late <= 0, round(amt_usd_me, 2), 0) AS current_amt,
       if(days_late > 0, round(amt_usd_me, 2), 0) AS past_due_amt,
       CASE WHEN posting_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-30' THEN strftime(posting_date, '%Y.%m')
       END AS fiscal_year_period
FROM ar_open_items i
LEFT JOIN customer_dimension c ON c.source_system = i.source_system AND c.customer_num_sk = i.customer_sk
