-- reads: error_log
WITH hours AS (
    SELECT date_trunc('hour', error_time) AS hour_start, count(*) AS error_count,
           count(DISTINCT user_name) AS affected_users,
           string_agg(DISTINCT error_category, ', ' ORDER BY error_category) AS error_categories
    FROM error_log GROUP BY 1
)
SELECT *, if(z_score > 3, 'CRITICAL', if(z_score > 2, 'SIGNIFICANT', if(z_score > 1, 'ELEVATED', 'NORMAL'))) AS spike_status
FROM (SELECT *, (error_count - avg(error_count) OVER ()) / nullif(stddev_samp(error_count) OVER (), 0) AS z_score FROM hours)
