-- reads: o2c_customer_summary
SELECT source_system, count(*) AS customer_records, count(DISTINCT customer_name) AS total_customers,
       count(DISTINCT customer_country) AS countries_served,
       sum(total_order_amount) AS customer_lifetime_revenue, avg(total_order_amount) AS avg_customer_lifetime_value,
       quantile_cont(total_order_amount::DOUBLE, 0.5) AS median_customer_lifetime_value,
       sum(total_outstanding) AS customer_current_ar,
       avg(avg_dso) AS avg_customer_dso, quantile_cont(median_dso, 0.5) AS median_customer_dso,
       count(*) FILTER (total_order_amount > 100000) AS high_value_customers,
       count(*) FILTER (avg_dso > 60) AS at_risk_customers,
       count(*) FILTER (total_order_amount > 100000 AND avg_dso > 60) AS high_value_at_risk,
       count(*) FILTER (avg_dso > 90) AS high_risk_customers,
       count(*) FILTER (total_outstanding > 0) AS customers_with_ar,
       count(*) FILTER (payment_behavior = 'EXCELLENT') AS excellent_payment_customers,
       count(*) FILTER (payment_behavior = 'POOR') AS poor_payment_customers
FROM o2c_customer_summary
GROUP BY 1
