"""Fund reports computed directly from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import filter_to_latest
from tallyhouse.plans.assets import dimensions, flows, marts, valuation
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds


def account_dimension(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the current investment accounts with their client, benchmark, fee and age."""
    feeds = Feeds(spark, source_dir)
    return dimensions.build_account_dimension(
        feeds["account_master"], feeds["reference_data"], as_of
    )


def fund_price_history(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return one price per fund and date, after corrections, with the fund's attributes and benchmark."""
    feeds = Feeds(spark, source_dir)
    return valuation.build_price_history(
        feeds["market_rates"],
        dimensions.build_fund_dimension(feeds["reference_data"], as_of),
    )


def holdings_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value every lot in euros using the fund price and exchange rate for its holding date."""
    feeds = Feeds(spark, source_dir)
    return dimensions.with_fund(
        _get_valued_lots(feeds), feeds["reference_data"], "asset_class"
    ).select(
        *marts.POSITION_KEY,
        "asset_class",
        "currency",
        "quantity",
        "nav_per_unit",
        "daily_return_pct",
        "fx_rate_to_eur",
        "market_value_eur",
        "cost_value_eur",
    )


def transaction_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fund transactions classified by flow direction and converted to euros."""
    feeds = Feeds(spark, source_dir)
    return flows.enrich_transactions(
        _get_classified_flows(feeds),
        _get_current_accounts(feeds),
        feeds["reference_data"],
    )


def account_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute opening, closing and average AUM, return, cash flows, income and trade count per account."""
    feeds = Feeds(spark, source_dir)
    return marts.account_performance(
        _get_valued_lots(feeds),
        _get_classified_flows(feeds),
        _get_current_accounts(feeds),
    )


def account_time_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound each account's daily fund returns into time-weighted growth factors for the period."""
    return marts.compute_time_weighted_returns(
        _get_valued_lots(Feeds(spark, source_dir))
    )


def client_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per client with current AUM, unrealized P&L, lifetime cash flows and AUM tier."""
    feeds = Feeds(spark, source_dir)
    return marts.client_overview(
        _get_latest_valued_lots(feeds),
        _get_classified_flows(feeds),
        _get_current_accounts(feeds),
        feeds["reference_data"],
    )


def fund_overview(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return one row per fund with its attributes, benchmark, fee and current AUM."""
    feeds = Feeds(spark, source_dir)
    return marts.build_fund_overview(
        _get_latest_valued_lots(feeds),
        dimensions.build_fund_dimension(feeds["reference_data"], as_of),
    )


def latest_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lots for the latest holding date, with both source-reported and computed market values."""
    return _get_latest_valued_lots(Feeds(spark, source_dir)).select(
        *marts.POSITION_KEY,
        "quantity",
        "currency",
        "market_value_local",
        "market_value_eur",
    )


def _get_valued_lots(feeds: Feeds) -> DataFrame:
    return valuation.value_lots(feeds["holdings"], feeds["market_rates"])


def _get_latest_valued_lots(feeds: Feeds) -> DataFrame:
    return valuation.value_lots(
        filter_to_latest(feeds["holdings"], "holding_date"), feeds["market_rates"]
    )


def _get_classified_flows(feeds: Feeds) -> DataFrame:
    return flows.classify_transactions(
        feeds["fund_transactions"], feeds["market_rates"]
    )


def _get_current_accounts(feeds: Feeds) -> DataFrame:
    return dimensions.get_current_accounts(feeds["account_master"])
