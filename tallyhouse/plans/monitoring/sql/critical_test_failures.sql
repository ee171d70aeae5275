-- reads: data_test_runs
SELECT query_id, start_time AS test_time, test_type, tested_table, if(has_errored, 'ERRORED', 'FAILED') AS outcome,
       if(has_errored, NULL, rows_produced) AS failing_rows,
       if(test_type IN ('unique', 'not_null'), 'CRITICAL', if(test_type = 'relationships', 'HIGH', 'MEDIUM')) AS severity,
       start_time >= TIMESTAMP '2025-06-26 23:00:00' AS is_active,
       CASE test_type WHEN 'unique' THEN 'Keys may repeat, so joins on them multiply rows'
                      WHEN 'not_null' THEN 'Required values may be missing'
                      WHEN 'relationships' THEN 'References may find no parent, so joins lose rows'
                      WHEN 'accepted_values' THEN 'Codes may lie outside their list'
                      ELSE 'Rows may break a business rule' END AS alert_description
FROM data_test_runs WHERE has_failed OR has_errored
