-- reads: error_log
SELECT schema_name, count(*) AS error_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(DISTINCT user_name) AS affected_users, min(error_time) AS first_error, max(error_time) AS last_error,
       first(error_category ORDER BY in_category DESC, error_category) AS top_category,
       max(in_category) AS top_category_count,
       string_agg(DISTINCT error_code, ', ' ORDER BY error_code) AS error_codes,
       CASE WHEN error_count > 100 THEN 'CRITICAL' WHEN error_count > 50 THEN 'HIGH'
            WHEN error_count > 20 THEN 'MODERATE' ELSE 'HEALTHY' END AS schema_health
FROM (SELECT *, count(*) OVER (PARTITION BY schema_name, error_category) AS in_category FROM error_log)
GROUP BY 1
