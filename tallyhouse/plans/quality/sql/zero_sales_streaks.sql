-- reads: customer_dimension
WITH sales AS (
    SELECT business_unit, order_date AS work_date, sum(order_amount_usd) AS amount
    FROM (SELECT DISTINCT * FROM sales_orders) o
    JOIN customer_dimension c ON c.source_system = o.source_system AND c.customer_num_sk = o.customer_id
    JOIN reference_data g ON g.ref_kind = 'ORG' AND g.source_system = o.source_system AND g.ref_code = o.profit_center
    WHERE c.customer_type = 'E'
    GROUP BY 1, 2
), days AS (
    SELECT business_unit, DATE '2025-06-02' + unnest(range(25))::INT AS work_date
    FROM (SELECT DISTINCT business_unit FROM reference_data WHERE ref_kind = 'ORG' AND business_unit IS NOT NULL)
)
SELECT business_unit, work_date, row_number() OVER unit AS work_day, coalesce(amount, 0) AS sales_usd,
       true AS highlight_flag
FROM days LEFT JOIN sales USING (business_unit, work_date)
WHERE isodow(work_date) <= 5
WINDOW unit AS (PARTITION BY business_unit ORDER BY work_date ROWS 4 PRECEDING)
QUALIFY work_day >= 5 AND max(abs(sales_usd)) OVER unit < 5000
