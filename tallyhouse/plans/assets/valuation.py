"""Fund prices, exchange rates and the valuation of holdings in euros as of each holding date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before
from tallyhouse.functions.keys import date_key, surrogate_key
from tallyhouse.functions.numbers import (
    MONEY,
    UNROUNDED_MONEY,
    rounded_pct,
    unrounded_difference,
    value_in_cents,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.assets.dimensions import with_account
from tallyhouse.sources.literals import literal_rows


def get_fund_prices(market_rates: DataFrame) -> DataFrame:
    """Return the latest price per fund and date by ``created_ts``, breaking ties by highest price."""
    latest_price = F.max(F.struct("created_ts", "rate", "daily_return_pct"))
    return (
        market_rates.where(F.col("rate_type") == "NAV")
        .groupBy(
            F.col("instrument").alias("fund_id"), F.col("rate_date").alias("price_date")
        )
        .agg(
            latest_price["rate"].alias("nav_per_unit"),
            latest_price["daily_return_pct"].alias("daily_return_pct"),
        )
    )


def build_price_history(market_rates: DataFrame, funds: DataFrame) -> DataFrame:
    """Return corrected prices with a surrogate key and fund dimension attributes."""
    return lookup(get_fund_prices(market_rates), funds, ["fund_id"]).select(
        "fund_id",
        "price_date",
        surrogate_key("fund_id", date_key("price_date")).alias("nav_key"),
        "nav_per_unit",
        "daily_return_pct",
        "fund_name",
        "isin",
        "fund_type",
        "asset_class",
        "ter_pct",
        "fund_age_years",
        "benchmark_name",
    )


def with_euro_rate(df: DataFrame, market_rates: DataFrame, date_col: str) -> DataFrame:
    """Add ``fx_rate_to_eur`` by joining on currency and ``date_col``, defaulting to 1 if there is no rate.

    Rates are deduplicated like prices, keeping the latest correction.
    """
    fx_rates = (
        market_rates.where((F.col("rate_type") == "FX") & (F.col("currency") == "EUR"))
        .groupBy("instrument", "rate_date")
        .agg(F.max(F.struct("created_ts", "rate"))["rate"])
        .toDF("currency", date_col, "fx_rate_to_eur")
    )
    return lookup(df, fx_rates, ["currency", date_col]).withColumn(
        "fx_rate_to_eur", F.coalesce("fx_rate_to_eur", F.lit(1))
    )


def value_lots(holdings: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Add each lot's market value and unrounded cost. Prices are not forward-filled: unpriced lots are valued at 0."""
    prices = get_fund_prices(market_rates).withColumnRenamed(
        "price_date", "holding_date"
    )
    priced_lots = with_euro_rate(
        lookup(holdings, prices, ["fund_id", "holding_date"]),
        market_rates,
        "holding_date",
    )
    return priced_lots.withColumns(
        {
            "market_value_eur": F.coalesce(
                value_in_cents("quantity", "nav_per_unit", "fx_rate_to_eur"), F.lit(0)
            ),
            "cost_value_eur": (
                F.col("cost_value_local") * F.col("fx_rate_to_eur")
            ).cast(UNROUNDED_MONEY),
            "num_positions": F.lit(1),
        }
    )


def sum_values(valued_lots: DataFrame, *group_cols: str) -> DataFrame:
    """Sum valued lots by ``group_cols``. Measure names are kept, so the result can replace them or be re-aggregated."""
    return valued_lots.groupBy(*group_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("market_value_eur", "cost_value_eur", "num_positions")
        ]
    )


def get_reporting_dates(as_of: date) -> list[date]:
    """Return the default statement dates: the previous month end and the business date."""
    return [days_before(as_of, as_of.day), as_of]


def get_lots_as_of(holdings: DataFrame, dates: Sequence[date]) -> DataFrame:
    """For each requested date, return the lots from the latest holding date on or before it, across all holdings."""
    holding_date, dates = F.col("holding_date"), sorted(set(dates))
    latest_dates = holdings.agg(
        *[
            F.max(F.when(holding_date <= requested_date, holding_date))
            for requested_date in dates
        ]
    ).first()
    date_mapping = literal_rows(
        holdings.sparkSession,
        zip(dates, latest_dates),
        "requested_date date, holding_date date",
    )
    return holdings.where(
        holding_date.isin([latest_date for latest_date in latest_dates if latest_date])
    ).join(date_mapping, "holding_date")


def statement(valued_lots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the portfolio statement from valued ``get_lots_as_of`` output. P&L is computed from the unrounded cost."""
    cost = F.col("cost_value_eur")
    unrealized_pnl = unrounded_difference("market_value_eur", cost)
    return with_account(
        valued_lots, accounts, "client_id", "client_name", "mandate_type"
    ).select(
        "requested_date",
        "holding_date",
        "account_id",
        "client_id",
        "client_name",
        "mandate_type",
        "fund_id",
        "quantity",
        "market_value_eur",
        cost.cast(MONEY).alias("cost_value_eur"),
        unrealized_pnl.cast(MONEY).alias("unrealized_pnl_eur"),
        F.when(cost > 0, rounded_pct(unrealized_pnl, cost, 4))
        .otherwise(0)
        .alias("unrealized_pnl_pct"),
    )
