-- reads: ar_open_items
SELECT fiscal_date, strftime(fiscal_date, '%Y%m%d') AS fiscal_day_key,
       strftime(fiscal_date, '%Y.%m') AS fiscal_year_period,
       strftime(fiscal_date, '%Y%m')::INT AS fiscal_year_period_int,
       year(fiscal_date) || '.Q' || quarter(fiscal_date) AS fiscal_year_quarter,
       strftime(fiscal_date, '%a') AS day_of_week,
       count(posting_date) AS open_items, coalesce(sum(amt_usd_me), 0) AS open_amt
FROM (SELECT DATE '2024-01-01' + n::INT AS fiscal_date FROM range(730) days(n))
LEFT JOIN ar_open_items ON posting_date = fiscal_date
GROUP BY fiscal_date
