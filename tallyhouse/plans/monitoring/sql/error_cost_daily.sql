-- reads: error_log, statement_credits
SELECT error_time::DATE AS error_date, error_category, count(*) AS error_count,
       count(DISTINCT affected_object) AS affected_objects,
       string_agg(DISTINCT e.error_code, ', ' ORDER BY e.error_code) AS error_codes,
       sum(total_elapsed_time) / 3600000 AS wasted_hours, 3 * sum(used) AS wasted_cost_usd,
       if(wasted_hours > 10, 'HIGH', if(wasted_hours > 1, 'MODERATE', if(wasted_hours > 0.1, 'LOW', 'MINIMAL')))
           AS cost_impact
FROM error_log e JOIN statement_credits USING (query_id)
GROUP BY 1, 2
