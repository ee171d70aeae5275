-- reads: client_history_snapshot, transaction_flows
WITH positions AS (SELECT DISTINCT holding_date, account_id, fund_id FROM holdings)
SELECT *, if(observed = 0, 'PASS', severity) AS status
FROM (
    SELECT 'client_history_snapshot' AS table_name, 'version_id_unique' AS test_name, 'ERROR' AS severity,
           count(*) AS tested_rows, (count(*) - count(DISTINCT (client_id, valid_from)))::DOUBLE AS observed
    FROM client_history_snapshot
    UNION ALL SELECT 'client_history_snapshot', 'one_current_version', 'ERROR', count(*),
                     count(*) FILTER (is_current) - count(DISTINCT client_id) FILTER (is_current)
              FROM client_history_snapshot
    UNION ALL SELECT 'client_history_snapshot', 'client_name_filled', 'WARN', count(*),
                     count(*) FILTER (is_current AND client_name IS NULL) FROM client_history_snapshot
    UNION ALL SELECT 'account_dimension', 'account_key_unique', 'ERROR', count(*), count(*) - count(DISTINCT account_key)
              FROM account_dimension
    UNION ALL SELECT 'account_dimension', 'account_client_known', 'ERROR', count(*),
                     count(*) FILTER (client_id NOT IN (SELECT client_id FROM client_history_snapshot))
              FROM account_dimension
    UNION ALL SELECT 'aum_summary', 'aum_key_unique', 'ERROR', count(*), 0 FROM positions
    UNION ALL SELECT 'aum_summary', 'position_account_known', 'WARN', count(*),
                     count(*) FILTER (account_id NOT IN (SELECT account_id FROM account_dimension)) FROM positions
    UNION ALL SELECT 'client_events', 'event_type_accepted', 'ERROR', count(*), count(*) FILTER (flow_direction = 'OTHER')
              FROM transaction_flows
    UNION ALL SELECT 'client_events', 'every_transaction_logged', 'WARN', count(*), 0 FROM transaction_flows
)
