-- reads: warehouse_cost_daily
WITH days AS (SELECT usage_date, sum(cost_usd) AS cost_usd FROM warehouse_cost_daily GROUP BY 1)
SELECT *, (cost_usd > spike_threshold_usd) IS TRUE AS is_spike
FROM (
    SELECT *, (SELECT sum(e.cost_usd) FROM days e
               WHERE e.usage_date BETWEEN date_trunc('month', d.usage_date) AND d.usage_date) AS month_to_date_usd,
              (SELECT avg(e.cost_usd) + 2 * stddev_samp(e.cost_usd) FROM days e
               WHERE e.usage_date BETWEEN d.usage_date - 14 AND d.usage_date - 1) AS spike_threshold_usd
    FROM days d
)
