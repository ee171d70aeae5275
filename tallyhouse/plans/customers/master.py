"""Build the current customer dimension and customer history from full extracts of the customer master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import composite_key
from tallyhouse.functions.text import contains_any_phrase
from tallyhouse.operators.joins import filter_to_latest, lookup
from tallyhouse.operators.snapshots import (
    CheckColumnsStrategy,
    TimestampStrategy,
    get_extract_dates,
    join_version_as_of,
)
from tallyhouse.sources.specs import TableSpec

# Trading name keywords that identify the company's own entities.
INTERNAL_NAMES = ("OMBRAVEX", "TULVANE", "KESTRUVO")

CUSTOMER_KEY = ("source_system", "customer_num_sk")
CUSTOMER_ATTRIBUTES = ("customer_name", "customer_type", "customer_country")

CHECK_COLUMNS_STRATEGY = CheckColumnsStrategy(
    CUSTOMER_KEY,
    compared=(
        *CUSTOMER_ATTRIBUTES,
        "customer_country_name",
        "customer_classification",
        "customer_account_group",
        "duns_number",
        "mdm_customer_global_ultimate_duns",
        "mdm_customer_global_ultimate_name",
        "mdm_customer_full_name",
    ),
)
TIMESTAMP_STRATEGY = TimestampStrategy(CUSTOMER_KEY, "update_ts")

DIMENSION_SPEC = TableSpec(
    """source_system string, customer_num_sk string, customer_key string, customer_name string, customer_type string,
    customer_country string, customer_classification string, customer_account_group string, duns_number string,
    global_ultimate_duns string, global_ultimate_name string, is_internal boolean""",
    required=(*CUSTOMER_KEY, "customer_key", "is_internal"),
)
HISTORY_SPEC = TableSpec(
    ", ".join(
        f"{name} string" for name in (*CUSTOMER_KEY, *CHECK_COLUMNS_STRATEGY.compared)
    )
    + """, load_ts timestamp_ntz, update_ts timestamp_ntz, version_id string, valid_from date, valid_to date,
    is_current boolean, record_status string, deleted_at date""",
    required=(*CUSTOMER_KEY, "version_id", "valid_from"),
)


def get_current_customers(
    customer_master: DataFrame, internal_names: Sequence[str] = INTERNAL_NAMES
) -> DataFrame:
    """Return customers from the latest extract, flagging internal ones by customer type or name match."""
    is_internal = F.col("customer_type") == "I"
    if internal_names:
        is_internal |= contains_any_phrase("customer_name", *internal_names)
    return filter_to_latest(customer_master, "extract_date").select(
        *CUSTOMER_KEY,
        composite_key("customer_num_sk", "source_system").alias("customer_key"),
        *CUSTOMER_ATTRIBUTES,
        "customer_classification",
        "customer_account_group",
        "duns_number",
        F.col("mdm_customer_global_ultimate_duns").alias("global_ultimate_duns"),
        F.col("mdm_customer_global_ultimate_name").alias("global_ultimate_name"),
        F.coalesce(is_internal, F.lit(False)).alias("is_internal"),
    )


def with_customer(df: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Add the current name, type and country of each row's ``customer_id``. Unmatched customers get nulls."""
    customers = filter_to_latest(customer_master, "extract_date").withColumnRenamed(
        "customer_num_sk", "customer_id"
    )
    join_keys = ["source_system", "customer_id"]
    return lookup(df, customers.select(*join_keys, *CUSTOMER_ATTRIBUTES), join_keys)


def build_customer_history(customer_master: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 customer history from all extracts in one batch."""
    return CHECK_COLUMNS_STRATEGY.advance(
        None, customer_master, get_extract_dates(customer_master)
    )


def join_orders_to_customer_history(
    sales_orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each order line to the customer version valid on its order date. ``valid_from`` is inclusive."""
    order_columns = [
        "source_system",
        "order_id",
        "order_line",
        "order_date",
        "customer_id",
        "order_amount_lcl",
    ]
    attributes = [
        "valid_from",
        "customer_name",
        "customer_country",
        "customer_classification",
        "record_status",
    ]
    versions = history.select(
        "source_system",
        F.col("customer_num_sk").alias("customer_id"),
        "valid_to",
        *attributes,
    )
    orders = sales_orders.select(order_columns).distinct()
    return join_version_as_of(
        orders, versions, ["source_system", "customer_id"], "order_date"
    ).drop("valid_to")
