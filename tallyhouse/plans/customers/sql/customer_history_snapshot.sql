WITH extracts AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date,
           lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM customer_master)
), states AS (
    SELECT *, to_json([source_system, customer_num_sk, customer_name, customer_type, customer_country,
                       customer_country_name, customer_classification, customer_account_group, duns_number,
                       mdm_customer_global_ultimate_duns, mdm_customer_global_ultimate_name,
                       mdm_customer_full_name])::VARCHAR AS state
    FROM customer_master JOIN extracts USING (extract_date)
), endings AS (
    SELECT s.* FROM states s ANTI JOIN states n ON n.state = s.state AND n.extract_date = s.next_date
), versions AS (
    SELECT s.*,
           (SELECT min(e.next_date) FROM endings e WHERE e.state = s.state AND e.extract_date >= s.extract_date)
               AS valid_to,
           s.extract_date = max(s.extract_date) OVER (PARTITION BY s.source_system, s.customer_num_sk) AS is_last
    FROM states s ANTI JOIN states p ON p.state = s.state AND p.extract_date = s.previous_date
)
SELECT source_system, customer_num_sk, extract_date AS valid_from, valid_to, customer_name, customer_type,
       customer_country, customer_classification, mdm_customer_global_ultimate_name, update_ts,
       valid_to IS NULL AS is_current,
       CASE WHEN valid_to IS NULL THEN 'ACTIVE' WHEN is_last THEN 'DELETED' ELSE 'HISTORICAL' END AS record_status,
       CASE WHEN is_last THEN valid_to END AS deleted_at
FROM versions
