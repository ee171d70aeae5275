"""Declared schemas for all feeds. Feed schemas are never inferred, so a type change fails at scan time."""

FEED_SCHEMAS = {
    "sales_orders": """
        source_system string, company_code string, order_id string, order_line bigint, customer_id string,
        order_number string, order_date date, order_type string, order_status string, order_quantity decimal(18,3),
        order_amount_lcl decimal(18,2), order_amount_usd decimal(18,2), currency_code string, sales_org string,
        sales_office string, profit_center string, distribution_channel string, division string,
        material_number string, material_description string, product_hierarchy string, created_by string,
        created_date timestamp_ntz, changed_by string, changed_date timestamp_ntz""",
    "invoices": """
        source_system string, company_code string, invoice_id string, invoice_line bigint, order_id string,
        order_line bigint, invoice_number string, invoice_date date, posting_date date, invoice_type string,
        invoice_status string, invoice_quantity decimal(18,3), invoice_amount_lcl decimal(18,2),
        invoice_amount_usd decimal(18,2), tax_amount_lcl decimal(18,2), freight_amount_lcl decimal(18,2),
        currency_code string, payment_terms_code string, gl_account string, profit_center string, sales_org string,
        created_by string, created_date timestamp_ntz""",
    "payments": """
        source_system string, company_code string, payment_id string, invoice_id string, invoice_line bigint,
        payment_reference string, payment_date date, clearing_date date, payment_method_code string,
        payment_amount_lcl decimal(18,2), payment_amount_usd decimal(18,2), discount_amount_lcl decimal(18,2),
        currency_code string, bank_account_id string, payment_status string, cleared_flag boolean,
        reconciled_flag boolean, reversed_flag boolean, created_by string, created_date timestamp_ntz""",
    "customer_master": """
        extract_date date, source_system string, customer_num_sk string, customer_name string, customer_type string,
        customer_country string, customer_country_name string, customer_classification string,
        customer_account_group string, duns_number string, mdm_customer_global_ultimate_duns string,
        mdm_customer_global_ultimate_name string, mdm_customer_full_name string, load_ts timestamp_ntz,
        update_ts timestamp_ntz""",
    "receivables": """
        source_system string, company_code string, accounting_doc string, account_doc_line_item string,
        fiscal_year string, amt_doc decimal(23,3), amt_usd_me decimal(23,3), doc_curr string, doc_date date,
        posting_date date, net_due_date date, clearing_date date, sold_to string, customer_num_sk string,
        gl_account string, profit_center string, sales_org string, payment_terms string, accounting_doc_type string,
        account_type string, special_gl_indicator string, reason_code string, credit_analyst_id string,
        load_ts timestamp_ntz, update_ts timestamp_ntz""",
    "account_master": """
        extract_date date, account_id string, client_id string, account_name string, account_type string,
        mandate_type string, base_currency string, inception_date date, benchmark_id string,
        management_fee_bps decimal(5,2), is_active boolean, client_name string, client_type string,
        client_segment string, domicile_country string, risk_profile string, relationship_manager string,
        client_is_active boolean, load_ts timestamp_ntz, update_ts timestamp_ntz""",
    "holdings": """
        holding_date date, account_id string, fund_id string, quantity decimal(18,6), cost_price decimal(18,6),
        cost_value_local decimal(18,2), market_value_local decimal(18,2), currency string, source_system string,
        created_ts timestamp_ntz""",
    "fund_transactions": """
        transaction_id string, transaction_date date, settlement_date date, account_id string, fund_id string,
        transaction_type string, quantity decimal(18,6), price_per_unit decimal(18,6), gross_amount decimal(18,2),
        fees decimal(18,2), tax_amount decimal(18,2), net_amount decimal(18,2), currency string,
        source_system string, created_ts timestamp_ntz""",
    "market_rates": """
        rate_date date, rate_type string, instrument string, currency string, rate decimal(18,8),
        daily_return_pct decimal(10,6), ytd_return_pct decimal(10,6), source_system string,
        created_ts timestamp_ntz""",
    "reference_data": """
        ref_kind string, source_system string, ref_code string, ref_name string, payment_terms_days int,
        bank_country string, bank_account_type string, business_group string, business_unit string, isin string,
        fund_type string, asset_class string, fund_currency string, inception_date date, benchmark_id string,
        ter_bps decimal(5,2), warehouse_name string, priority int, effective_to date, is_active boolean,
        load_ts timestamp_ntz""",
    "query_history": """
        query_id string, start_time timestamp_ntz, end_time timestamp_ntz, user_name string, role_name string,
        warehouse_name string, warehouse_size string, database_name string, schema_name string, query_type string,
        execution_status string, error_code string, error_message string, query_text string, query_tag string,
        total_elapsed_time bigint, execution_time bigint, compilation_time bigint, queued_overload_time bigint,
        queued_provisioning_time bigint, queued_repair_time bigint, transaction_blocked_time bigint,
        rows_produced bigint, bytes_scanned bigint, bytes_written bigint, bytes_spilled_to_local_storage bigint,
        bytes_spilled_to_remote_storage bigint""",
    "build_runs": """
        run_id string, project_name string, environment string, run_command string, task_name string,
        after_task string, scheduled_time timestamp_ntz, run_started_at timestamp_ntz, run_ended_at timestamp_ntz,
        warehouse_name string, user_name string,
        models array<struct<
            model_name: string, layer_name: string, materialization: string, status: string, error_message: string,
            started_at: timestamp_ntz, ended_at: timestamp_ntz, rows_affected: bigint, query_id: string>>,
        log_text string""",
    # The feeds below are optional. Only the reports and alert rules for their subject areas require them.
    "login_history": """
        login_id bigint, login_time timestamp_ntz, user_name string, client_address string, client_type string,
        auth_method string, is_success boolean, error_message string""",
    "table_inventory": """
        table_id bigint, database_name string, schema_name string, table_name string, table_type string,
        row_count bigint, size_bytes bigint, created_at timestamp_ntz, last_altered timestamp_ntz""",
    "storage_daily": "usage_date date, volume_id bigint, database_name string, size_bytes bigint",
    "change_streams": """
        stream_id bigint, database_name string, schema_name string, stream_name string, source_table_id bigint,
        is_stale boolean, stale_after timestamp_ntz, deleted_at timestamp_ntz""",
}
