-- reads: model_log_entries
SELECT m.*, ref_code AS rule_code, priority, coalesce(r.warehouse_name, 'WH_FALLBACK') AS warehouse_name
FROM (SELECT DISTINCT project_name, environment, layer_name, model_name FROM model_log_entries) m
LEFT JOIN (
    FROM reference_data
    WHERE ref_kind = 'COMPUTE_RULE' AND source_system = 'GLOBAL' AND is_active
      AND (effective_to < DATE '2025-06-26') IS NOT TRUE
) r ON ref_code IN (project_name, environment, layer_name, model_name, 'DEFAULT')
WHERE model_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_name, environment, layer_name, model_name ORDER BY priority NULLS LAST, ref_code) = 1
