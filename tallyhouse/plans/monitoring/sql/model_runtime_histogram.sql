-- reads: model_executions
SELECT bucket_order, [1, 5, 10, 30, 60, 300][bucket_order] AS limit_seconds, count(*) AS build_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       100 * sum(count(*)) OVER (ORDER BY bucket_order) / sum(count(*)) OVER () AS within_limit_pct
FROM (
    SELECT 1 + len(list_filter([1, 5, 10, 30, 60, 300], lambda bound: runtime_seconds >= bound)) AS bucket_order
    FROM model_executions WHERE status = 'SUCCESS'
)
GROUP BY 1
