SELECT source_system, count(*) FILTER (age = 1) AS curr_row_count, count(*) FILTER (age = 2) AS prev_row_count,
       curr_row_count - prev_row_count AS count_diff,
       sign(count_diff) * ((20000 * abs(count_diff) + prev_row_count) // nullif(2 * prev_row_count, 0)) * 0.01
           AS variance_pct,
       (curr_row_count = 0 OR count_diff < 0 OR variance_pct > 5) IS TRUE AS highlight_flag
FROM (SELECT source_system, dense_rank() OVER (ORDER BY extract_date DESC) AS age FROM customer_master)
GROUP BY 1
