"""Schemas for the full-refresh fund tables. Incremental tables follow their schema evolution policy instead."""

from tallyhouse.sources.specs import TableSpec

ACCOUNTS = TableSpec(
    """account_id string, account_key string, client_id string, client_name string, client_type string,
    client_segment string, account_name string, account_type string, mandate_type string, base_currency string,
    benchmark_id string, benchmark_name string, management_fee_pct decimal(7,4), account_age_years int,
    is_active boolean""",
    required=("account_id", "account_key", "client_id"),
)
STATEMENT = TableSpec(
    """requested_date date, holding_date date, account_id string, client_id string, client_name string,
    mandate_type string, fund_id string, quantity decimal(18,6), market_value_eur decimal(38,2),
    cost_value_eur decimal(38,2), unrealized_pnl_eur decimal(38,2), unrealized_pnl_pct decimal(38,4)""",
    required=("requested_date", "account_id", "fund_id", "market_value_eur"),
)
PERFORMANCE = TableSpec(
    """account_id string, client_id string, period_start date, period_end date, period_days int,
    opening_aum_eur decimal(38,2), closing_aum_eur decimal(38,2), avg_aum_eur double,
    total_unrealized_pnl_eur decimal(38,10), total_return_pct decimal(38,4), total_net_flows_eur decimal(38,10),
    total_dividends_eur decimal(38,2), total_fees_eur decimal(38,2), total_trades bigint""",
    required=("account_id", "closing_aum_eur"),
)
TIME_SERIES = TableSpec(
    """client_id string, mandate_type string, asset_class string, holding_date date, year_month string,
    day_of_week int, is_month_end boolean, daily_aum_eur decimal(38,2), daily_cost_eur decimal(38,10),
    daily_positions bigint, aum_change_eur decimal(38,2), aum_change_pct decimal(38,4)""",
    required=("holding_date", "daily_aum_eur"),
)
OVERVIEW = TableSpec(
    """client_id string, current_aum_eur decimal(38,2), current_cost_eur decimal(38,10),
    current_pnl_eur decimal(38,10), num_accounts bigint, num_funds bigint, num_mandate_types bigint,
    num_asset_classes bigint, total_inflows_eur decimal(38,2), total_outflows_eur decimal(38,2),
    total_net_flows_eur decimal(38,2), total_dividends_eur decimal(38,2), total_fees_eur decimal(38,2),
    total_transactions bigint, total_trades bigint, client_tier string""",
    required=("current_aum_eur", "client_tier"),
)
