"""Receivables reports computed directly from a source directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.receivables import aging
from tallyhouse.plans.receivables.aging import LEDGER_SYSTEMS
from tallyhouse.plans.receivables.fiscal import fiscal_calendar
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import read_feed


def ar_open_items(
    spark: SparkSession, source_dir: str, source_systems: Sequence[str] = LEDGER_SYSTEMS
) -> DataFrame:
    """Return the open customer items in the ledger."""
    return aging.open_items(read_feed(spark, source_dir, "receivables"), source_systems)


def ar_aging_by_customer(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return open receivables per customer, with one amount column per aging bucket."""
    return aging.summarize_by_customer(
        aging.with_aging(ar_open_items(spark, source_dir), as_of)
    )


def ar_aging_by_company(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return open receivables per company code and aging bucket."""
    return aging.summarize_by_bucket(
        aging.with_aging(ar_open_items(spark, source_dir), as_of)
    )


def fiscal_calendar_postings(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the fiscal calendar with the count and amount of open receivables posted each day."""
    return aging.postings_per_day(
        ar_open_items(spark, source_dir), fiscal_calendar(spark, as_of)
    )
