"""Assets under management (AUM) and performance marts.

``valued`` accepts either valued lots or their position-level totals from ``sum_values``. An omnibus account may hold
a large share of all lots, causing data skew. Lots are therefore aggregated before any window function, and joined to
accounts only through ``lookup``, which splits hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import weekday_from_sunday
from tallyhouse.functions.keys import date_key, row_hash, surrogate_key
from tallyhouse.functions.numbers import (
    UNROUNDED_MONEY,
    mean,
    or_zero,
    pct,
    rounded_pct,
    sum_or_zero,
    unrounded_difference,
)
from tallyhouse.functions.tiers import at_least
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.assets.dimensions import with_account, with_fund
from tallyhouse.plans.assets.flows import sum_dividends, sum_gross_amount, count_trades
from tallyhouse.plans.assets.valuation import sum_values

POSITION_KEY = ("holding_date", "account_id", "fund_id")
AUM_MEASURES = (
    "total_market_value_eur",
    "total_cost_value_eur",
    "total_unrealized_pnl_eur",
    "num_positions",
)
CLIENT_TIERS_EUR = {"TIER_1": 100_000_000, "TIER_2": 10_000_000, "TIER_3": 1_000_000}


def compute_position_totals(positions: DataFrame) -> DataFrame:
    """Compute the AUM summary measures from position-level ``sum_values`` output."""
    return positions.select(
        *POSITION_KEY,
        F.col("market_value_eur").alias("total_market_value_eur"),
        F.col("cost_value_eur").alias("total_cost_value_eur"),
        unrounded_difference("market_value_eur", "cost_value_eur").alias(
            "total_unrealized_pnl_eur"
        ),
        "num_positions",
    )


def aum_summary(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return AUM per date, account and fund, with a surrogate key and a hash of the measures."""
    return with_account(
        compute_position_totals(positions), accounts, "client_id", "mandate_type"
    ).select(
        surrogate_key("account_id", "fund_id", date_key("holding_date")).alias(
            "aum_key"
        ),
        *POSITION_KEY,
        "client_id",
        "mandate_type",
        *AUM_MEASURES,
        row_hash(*AUM_MEASURES).alias("row_hash"),
    )


def aum_mismatches(
    valued: DataFrame, summary: DataFrame, tolerance_pct: int = 1
) -> DataFrame:
    """Return account-date pairs where the AUM summary differs from the holdings by more than ``tolerance_pct``.

    Pairs whose holdings total 0 are always included.
    """
    group_cols = ["holding_date", "account_id"]
    combined_df = union_all(
        [
            valued.select(*group_cols, "market_value_eur"),
            summary.select(*group_cols, "total_market_value_eur"),
        ]
    )
    aum_totals = combined_df.groupBy(*group_cols).agg(
        sum_or_zero("market_value_eur").alias("source_aum_eur"),
        sum_or_zero("total_market_value_eur").alias("mart_aum_eur"),
    )
    source_aum = F.abs("source_aum_eur")
    difference = F.abs(F.col("source_aum_eur") - F.col("mart_aum_eur"))
    return aum_totals.where(
        (source_aum == 0) | (difference * 100 > source_aum * tolerance_pct)
    ).withColumns(
        {
            "aum_difference": difference,
            "difference_pct": F.coalesce(pct(difference, source_aum), F.lit(100.0)),
        }
    )


def account_performance(
    valued: DataFrame, flows: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute opening and closing AUM, return, cash flows and income per account.

    AUM and cash flows are each aggregated to one row per account before the join, to avoid double-counting flows.
    """
    holding_date = F.col("holding_date")
    market_value = F.col("market_value_eur")
    opening_aum = F.min_by(market_value, holding_date)
    closing_aum = F.max_by(market_value, holding_date)
    account_aum = (
        sum_values(valued, "account_id", "holding_date")
        .groupBy("account_id")
        .agg(
            F.min(holding_date).alias("period_start"),
            F.max(holding_date).alias("period_end"),
            F.datediff(F.max(holding_date), F.min(holding_date)).alias("period_days"),
            opening_aum.alias("opening_aum_eur"),
            closing_aum.alias("closing_aum_eur"),
            mean(market_value).alias("avg_aum_eur"),
            unrounded_difference(
                closing_aum, F.max_by("cost_value_eur", holding_date)
            ).alias("total_unrealized_pnl_eur"),
            _growth_pct(closing_aum, opening_aum).alias("total_return_pct"),
        )
    )
    transaction_totals = flows.groupBy("account_id").agg(
        sum_or_zero(
            F.col("net_flow_amount") * F.col("fx_rate_to_eur"), UNROUNDED_MONEY
        ).alias("total_net_flows_eur"),
        sum_dividends().alias("total_dividends_eur"),
        sum_gross_amount("COST").alias("total_fees_eur"),
        count_trades().alias("total_trades"),
    )
    performance = _with_transaction_totals(
        account_aum, transaction_totals, "account_id"
    )
    return with_account(performance, accounts, "client_id").select(
        "account_id", "client_id", *performance.columns[1:]
    )


def compute_time_weighted_returns(lots: DataFrame) -> DataFrame:
    """Compound each account's daily fund returns into growth factors unaffected by deposits and withdrawals.

    ``weighted_growth`` weights each day's lots by market value; ``simple_growth`` uses their unweighted mean.
    """
    market_value = F.col("market_value_eur").cast("decimal(26,2)")
    gross_return_pct = F.col("daily_return_pct") + 100
    daily_returns = (
        lots.where(gross_return_pct.isNotNull())
        .groupBy("account_id", "holding_date")
        .agg(
            F.sum(F.when(market_value > 0, gross_return_pct * market_value))
            .cast("double")
            .alias("weighted_sum"),
            F.sum(F.when(market_value > 0, market_value))
            .cast("double")
            .alias("weight"),
            mean(F.when(market_value > 0, gross_return_pct)).alias("simple_mean"),
        )
    )
    return (
        daily_returns.where(F.col("weight") > 0)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("priced_days"),
            F.min("holding_date").alias("first_day"),
            F.max("holding_date").alias("last_day"),
            F.product(F.col("weighted_sum") / F.col("weight") / 100).alias(
                "weighted_growth"
            ),
            F.product(F.col("simple_mean") / 100).alias("simple_growth"),
        )
    )


def aum_time_series(
    valued: DataFrame, accounts: DataFrame, reference_data: DataFrame
) -> DataFrame:
    """Compute daily AUM per client, mandate and asset class, with the change from each series' previous row."""
    series_key = ["client_id", "mandate_type", "asset_class"]
    holding_date = F.col("holding_date")
    market_value = F.col("market_value_eur")
    enriched_df = with_account(
        with_fund(valued, reference_data, "asset_class"),
        accounts,
        "client_id",
        "mandate_type",
    )
    daily_aum = sum_values(enriched_df, *series_key, "holding_date")
    previous_value = F.lag(market_value).over(
        Window.partitionBy(*series_key).orderBy(holding_date)
    )
    return daily_aum.select(
        *series_key,
        holding_date,
        F.date_format(holding_date, "yyyy-MM").alias("year_month"),
        weekday_from_sunday(holding_date).alias("day_of_week"),
        (holding_date == F.last_day(holding_date)).alias("is_month_end"),
        market_value.alias("daily_aum_eur"),
        F.col("cost_value_eur").alias("daily_cost_eur"),
        F.col("num_positions").alias("daily_positions"),
        (market_value - previous_value).alias("aum_change_eur"),
        _growth_pct(market_value, previous_value).alias("aum_change_pct"),
    )


def client_overview(
    latest_holdings: DataFrame,
    flows: DataFrame,
    accounts: DataFrame,
    reference_data: DataFrame,
) -> DataFrame:
    """Summarize the latest valued holdings and all cash flows per client.

    Unknown accounts are grouped under a null ``client_id``.
    """
    positions = with_fund(
        sum_values(latest_holdings, "account_id", "fund_id"),
        reference_data,
        "asset_class",
    )
    total_value = F.sum("market_value_eur")
    total_cost = F.sum("cost_value_eur")
    client_aum = (
        with_account(positions, accounts, "client_id", "mandate_type")
        .groupBy("client_id")
        .agg(
            total_value.alias("current_aum_eur"),
            total_cost.alias("current_cost_eur"),
            unrounded_difference(total_value, total_cost).alias("current_pnl_eur"),
            F.count_distinct("account_id").alias("num_accounts"),
            F.count_distinct("fund_id").alias("num_funds"),
            F.count_distinct("mandate_type").alias("num_mandate_types"),
            F.count_distinct("asset_class").alias("num_asset_classes"),
        )
    )
    measures = {
        "total_inflows_eur": sum_gross_amount("INFLOW"),
        "total_outflows_eur": sum_gross_amount("OUTFLOW"),
        "total_net_flows_eur": sum_gross_amount("INFLOW") - sum_gross_amount("OUTFLOW"),
        "total_dividends_eur": sum_dividends(),
        "total_fees_eur": sum_gross_amount("COST"),
        "total_transactions": F.count("*"),
        "total_trades": count_trades(),
    }
    account_totals = flows.groupBy("account_id").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    grouped_by_client = with_account(account_totals, accounts, "client_id").groupBy(
        "client_id"
    )
    transaction_totals = grouped_by_client.agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    overview = _with_transaction_totals(client_aum, transaction_totals, "client_id")
    return overview.withColumn(
        "client_tier", at_least("current_aum_eur", CLIENT_TIERS_EUR, "TIER_4")
    )


def build_fund_overview(latest_holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Join the fund dimension to the latest holding totals per fund, keeping funds missing from either side."""
    fund_totals = latest_holdings.groupBy("fund_id").agg(
        F.count_distinct("account_id").alias("num_accounts"),
        F.sum("num_positions").alias("num_positions"),
        F.sum("market_value_eur").alias("current_aum_eur"),
    )
    return funds.join(fund_totals, "fund_id", "full").withColumns(
        {name: or_zero(name) for name in fund_totals.columns[1:]}
    )


def _growth_pct(value: Column, base: Column) -> Column:
    return F.when(base > 0, rounded_pct(value - base, base, 4)).otherwise(0)


def _with_transaction_totals(
    aum: DataFrame, transaction_totals: DataFrame, join_key: str
) -> DataFrame:
    """Left join transaction totals, defaulting to 0 for keys with no transactions."""
    return aum.join(transaction_totals, join_key, "left").withColumns(
        {name: or_zero(name) for name in transaction_totals.drop(join_key).columns}
    )
