WITH extracts AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date,
           lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM account_master)
), states AS (
    SELECT *, to_json([client_id, client_name, client_type, client_segment, domicile_country, risk_profile,
                       relationship_manager, client_is_active::VARCHAR])::VARCHAR AS state
    FROM account_master JOIN extracts USING (extract_date)
    QUALIFY row_number() OVER (PARTITION BY extract_date, client_id ORDER BY account_id) = 1
), endings AS (
    SELECT s.* FROM states s ANTI JOIN states n ON n.state = s.state AND n.extract_date = s.next_date
), versions AS (
    SELECT s.*,
           (SELECT min(e.next_date) FROM endings e WHERE e.state = s.state AND e.extract_date >= s.extract_date)
               AS valid_to,
           s.extract_date = max(s.extract_date) OVER (PARTITION BY s.client_id) AS is_last
    FROM states s ANTI JOIN states p ON p.state = s.state AND p.extract_date = s.previous_date
)
SELECT client_id, extract_date AS valid_from, valid_to, client_name, client_type, client_segment, domicile_country,
       risk_profile, relationship_manager, client_is_active, valid_to IS NULL AS is_current,
       CASE WHEN is_current AND client_is_active THEN 'ACTIVE' WHEN is_current AND NOT client_is_active THEN 'INACTIVE'
            WHEN NOT is_current AND is_last THEN 'DELETED' ELSE 'HISTORICAL' END AS record_status,
       CASE WHEN is_last THEN valid_to END AS deleted_at
FROM versions
