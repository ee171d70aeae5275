"""Jobs that write the customer dimension and customer history. Each returns the persisted table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.snapshots import update_history
from tallyhouse.plans.customers import master
from tallyhouse.plans.customers.master import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.warehouse import Run, Warehouse


def customer_dimension(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
    internal_names: Sequence[str] = master.INTERNAL_NAMES,
) -> DataFrame:
    """Publish the current customers, flagging the company's own entities."""
    customers = master.get_current_customers(
        read_feed(spark, source_dir, "customer_master"), internal_names
    )
    return Warehouse(spark, target_dir, run).publish(
        "customer_dimension", customers, master.DIMENSION_SPEC
    )


def customer_history_snapshot(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Update the SCD Type 2 customer history by comparing attributes. Also detects deleted and reinserted customers."""
    extracts = read_feed(spark, source_dir, "customer_master")
    warehouse = Warehouse(spark, target_dir, run)
    return update_history(
        warehouse, "customer_history_snapshot", extracts, master.CHECK_COLUMNS_STRATEGY
    ).select(
        *CUSTOMER_KEY,
        "valid_from",
        "valid_to",
        *CUSTOMER_ATTRIBUTES,
        "customer_classification",
        "mdm_customer_global_ultimate_name",
        "update_ts",
        "is_current",
        "record_status",
        "deleted_at",
    )


def customer_timestamp_snapshot(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Update the SCD Type 2 customer history using the source's update timestamp.

    Changes that do not advance the timestamp are not detected.
    """
    extracts = read_feed(spark, source_dir, "customer_master")
    warehouse = Warehouse(spark, target_dir, run)
    return update_history(
        warehouse, "customer_timestamp_snapshot", extracts, master.TIMESTAMP_STRATEGY
    ).select(
        *CUSTOMER_KEY,
        "valid_from",
        "valid_to",
        "captured_on",
        *CUSTOMER_ATTRIBUTES,
        "customer_classification",
    )
