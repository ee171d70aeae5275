-- reads: ar_aging_build
SELECT source_system, customer_sk, count(*) AS item_count, sum(amount) AS total_amt,
       sum(if(aging_bucket = 'CURRENT', amount, 0)) AS amt_current,
       sum(if(aging_bucket = '1-30', amount, 0)) AS amt_1_30,
       sum(if(aging_bucket = '31-60', amount, 0)) AS amt_31_60,
       sum(if(aging_bucket = '61-90', amount, 0)) AS amt_61_90,
       sum(if(aging_bucket = '91-120', amount, 0)) AS amt_91_120,
       sum(if(aging_bucket = '121-150', amount, 0)) AS amt_121_150,
       sum(if(aging_bucket = '151-180', amount, 0)) AS amt_151_180,
       sum(if(aging_bucket = '181-360', amount, 0)) AS amt_181_360,
       sum(if(aging_bucket = '361+', amount, 0)) AS amt_361_plus,
       max(days_late) AS max_days_late
FROM (SELECT *, coalesce(amt_usd_me, 0) AS amount FROM ar_aging_build)
GROUP BY 1, 2
