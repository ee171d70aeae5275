"""Data quality reports computed directly from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import close_of_day
from tallyhouse.plans.o2c import reports as o2c
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.o2c.reconciliation import join_order_documents
from tallyhouse.plans.quality import (
    business_rules,
    freshness,
    integrity,
    layers,
    scorecard,
)
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds, read_feed
from tallyhouse.sources.files import materialize


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report freshness per feed and source system as of the close of the business day."""
    return freshness.freshness_by_system(Feeds(spark, source_dir), close_of_day(as_of))


def fund_source_freshness(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the freshness of holdings, fund transactions and market rates per source system."""
    return freshness.freshness_by_system(
        Feeds(spark, source_dir), close_of_day(as_of), freshness.FUND_FRESHNESS_POLICIES
    )


def missing_loads(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report how many of the last seven days had a load and how overdue the next one is, per feed and source system."""
    return freshness.check_missing_loads(Feeds(spark, source_dir), close_of_day(as_of))


def enrichment_gaps(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the percentage of staged orders, invoices and payments whose master data lookup returned no name."""
    staging_functions = (o2c.staged_orders, o2c.staged_invoices, o2c.staged_payments)
    return integrity.enrichment_gaps(
        *[stage(spark, source_dir, as_of) for stage in staging_functions]
    )


def key_integrity(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report null and duplicate keys in the feeds, the reconciliation mart and the customer dimension."""
    feeds = Feeds(spark, source_dir)
    return integrity.check_keys(
        feeds, join_order_documents(*_stage_documents(feeds, as_of))
    )


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows that reference a missing parent, per relationship and source system."""
    return integrity.check_referential_integrity(Feeds(spark, source_dir))


def null_rate_profile(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report per-column null rates for the reconciliation mart."""
    return integrity.check_nulls(
        integrity.build_mart_for_checks(Feeds(spark, source_dir), as_of)
    )


def layer_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compare row counts and amounts across the source, staging and the reconciliation mart."""
    feeds = Feeds(spark, source_dir)
    staged = _stage_documents(feeds, as_of)
    return layers.check_layers(feeds, staged, join_order_documents(*staged))


def data_quality_scorecard(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Combine the completeness, reconciliation, null and key checks into a weighted score and grade."""
    return scorecard.score(**_run_mart_checks(Feeds(spark, source_dir), as_of))


def integrity_issue_list(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return a prioritized list of primary key, foreign key, null and consistency issues."""
    feeds = Feeds(spark, source_dir)
    return scorecard.issue_list(
        links=integrity.check_referential_integrity(feeds),
        **_run_mart_checks(feeds, as_of)
    )


def master_count_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare customer counts per source system with the previous extract, flagging drops and spikes."""
    return business_rules.compare_latest_extracts(
        read_feed(spark, source_dir, "customer_master")
    )


def org_hierarchy_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report profit centers outside the organization hierarchy, with their order totals."""
    feeds = Feeds(spark, source_dir)
    return business_rules.find_hierarchy_gaps(
        feeds["reference_data"], feeds["sales_orders"]
    )


def zero_sales_streaks(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report business units with no external sales for five consecutive workdays in the month to date."""
    feeds = Feeds(spark, source_dir)
    return business_rules.zero_sales_streaks(
        feeds["sales_orders"], feeds["customer_master"], feeds["reference_data"], as_of
    )


def _stage_documents(
    feeds: Feeds, as_of: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return staging.deduplicate_documents(feeds, staging.history_start(as_of))


def _run_mart_checks(feeds: Feeds, as_of: date) -> dict[str, DataFrame]:
    """Materialize the mart once and run the key, null and layer checks against it."""
    mart = materialize(integrity.build_mart_for_checks(feeds, as_of), "reconciliation")
    return {
        "keys": integrity.check_keys(feeds, mart),
        "nulls": integrity.check_nulls(mart),
        "layers": layers.check_layers(feeds, _stage_documents(feeds, as_of), mart),
    }
