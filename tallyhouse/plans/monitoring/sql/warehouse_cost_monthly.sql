-- reads: warehouse_cost_daily
SELECT *, total_cost_usd / active_days AS avg_daily_cost_usd,
       100 * (total_cost_usd / nullif(lag(total_cost_usd) OVER (ORDER BY usage_month), 0) - 1) AS mom_change_pct,
       CASE WHEN total_cost_usd > 200 THEN 'OVER_BUDGET' WHEN total_cost_usd > 100 THEN 'NEAR_BUDGET'
            ELSE 'UNDER_BUDGET' END AS budget_status,
       CASE WHEN usage_month = DATE '2025-06-01' THEN total_cost_usd * 30 / 26 END AS projected_cost_usd
FROM (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, sum(query_count)::BIGINT AS total_queries,
           sum(credits) AS total_credits, sum(cost_usd) AS total_cost_usd, count(DISTINCT usage_date) AS active_days
    FROM warehouse_cost_daily GROUP BY 1
)
