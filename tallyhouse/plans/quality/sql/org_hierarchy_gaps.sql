SELECT g.source_system, ref_code AS org_code, ref_name AS org_name, count(order_id) AS order_lines,
       coalesce(sum(o.order_amount_usd), 0) AS order_amount_usd, true AS highlight_flag
FROM reference_data g
LEFT JOIN (SELECT DISTINCT * FROM sales_orders) o ON o.source_system = g.source_system AND o.profit_center = g.ref_code
WHERE ref_kind = 'ORG' AND business_group IS NULL AND business_unit IS NULL
  AND NOT regexp_full_match(ref_code, '(?s)(Total|No|Suspense).Organization')
GROUP BY 1, 2, 3
