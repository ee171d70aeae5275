SELECT source_system, company_code, accounting_doc AS document_number, account_doc_line_item AS document_line,
       fiscal_year AS document_year, sold_to AS customer_number, customer_num_sk AS customer_sk, amt_doc, amt_usd_me,
       doc_curr AS doc_currency, posting_date, net_due_date AS due_date, gl_account, profit_center, payment_terms,
       credit_analyst_id
FROM receivables
WHERE source_system IN ('ERP01', 'ERP02', 'ERP03', 'ERP04', 'ERP05', 'ERP06')
  AND clearing_date IS NULL AND account_type = 'D' AND (special_gl_indicator IN ('A', 'F', 'G')) IS NOT TRUE
