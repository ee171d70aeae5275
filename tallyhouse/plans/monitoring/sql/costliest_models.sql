-- reads: model_cost_ranking
SELECT row_number() OVER dearest_first AS cost_rank, model_name, total_seconds, cost_usd,
       100 * cost_usd / nullif(sum(cost_usd) OVER (), 0) AS share_pct,
       100 * sum(cost_usd) OVER dearest_first / nullif(sum(cost_usd) OVER (), 0) AS cumulative_pct
FROM model_cost_ranking
WINDOW dearest_first AS (ORDER BY total_seconds DESC, model_name)
QUALIFY row_number() OVER dearest_first <= 10
