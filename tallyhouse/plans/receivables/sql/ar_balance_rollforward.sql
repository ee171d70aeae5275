WITH items AS (
    SELECT source_system, customer_num_sk AS customer_sk, coalesce(amt_usd_me, 0) AS amount, posting_date, net_due_date,
           if(clearing_date < posting_date, posting_date, clearing_date) AS cleared_on
    FROM receivables
    WHERE source_system IN ('ERP01', 'ERP02', 'ERP03', 'ERP04', 'ERP05', 'ERP06') AND account_type = 'D'
      AND coalesce(special_gl_indicator, '') NOT IN ('A', 'F', 'G') AND posting_date IS NOT NULL
), months AS (
    SELECT *, last_day(month_start) AS month_end, cleared_on IS NULL OR cleared_on > month_end AS is_open
    FROM (SELECT *, unnest(generate_series(date_trunc('month', posting_date), least(cleared_on, DATE '2025-05-31'),
                                           INTERVAL 1 MONTH)) AS month_start
          FROM items)
)
SELECT month_end, source_system, customer_sk, sum(if(posting_date < month_start, amount, 0)) AS opening_amt,
       sum(if(posting_date >= month_start, amount, 0)) AS posted_amt, sum(if(is_open, 0, amount)) AS cleared_amt,
       sum(if(is_open, amount, 0)) AS closing_amt, count(*) FILTER (is_open) AS open_items,
       sum(if(is_open AND net_due_date < month_end, amount, 0)) AS past_due_amt
FROM months GROUP BY ALL
