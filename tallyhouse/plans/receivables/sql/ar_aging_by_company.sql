-- reads: ar_aging_build
SELECT source_system, company_code, aging_bucket, count(*) AS item_count, count(DISTINCT customer_sk) AS customer_count,
       coalesce(sum(amt_usd_me), 0) AS total_amt
FROM ar_aging_build
GROUP BY 1, 2, 3
