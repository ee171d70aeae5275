SELECT source_system, customer_num_sk, customer_num_sk || '|' || source_system AS customer_key,
       customer_name, customer_type, customer_country, customer_classification, customer_account_group, duns_number,
       mdm_customer_global_ultimate_duns AS global_ultimate_duns,
       mdm_customer_global_ultimate_name AS global_ultimate_name,
       (customer_type = 'I' OR regexp_matches(
           translate(customer_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           'OMBRAVEX|TULVANE|KESTRUVO')) IS TRUE AS is_internal
FROM customer_master
WHERE extract_date = (SELECT max(extract_date) FROM customer_master)
