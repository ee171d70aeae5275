"""Primary key, referential integrity and null checks.

All tables in a check share one shuffle. Rows are pre-aggregated per key before it, which limits skew from hot keys.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import composite_key
from tallyhouse.functions.numbers import or_zero, pct
from tallyhouse.functions.tiers import below, first_match
from tallyhouse.operators.frames import union_with_placeholders, union_labelled
from tallyhouse.plans.customers.master import get_current_customers
from tallyhouse.plans.o2c.reconciliation import (
    MART_KEY,
    is_invoiced,
    is_paid,
    reconcile_feeds,
)
from tallyhouse.sources.feeds import Feeds, get_system_reference

FEED_KEYS = {
    "sales_orders": ("source_system", "order_id", "order_line"),
    "invoices": ("source_system", "invoice_id", "invoice_line"),
    "payments": ("source_system", "payment_id"),
    "receivables": (
        "source_system",
        "company_code",
        "accounting_doc",
        "account_doc_line_item",
        "fiscal_year",
    ),
    "fund_transactions": ("transaction_id",),
}
PROFILED_COLUMNS = (
    "customer_name",
    "customer_country",
    "order_amount",
    "invoice_amount",
    "due_date",
    "payment_amount",
    "bank_name",
    "days_order_to_cash",
)
NULL_RATE_PCT = {"EXCELLENT": 1, "ACCEPTABLE": 5, "HIGH": 20}


class Relationship(NamedTuple):
    """A foreign key relationship. ``columns`` maps child columns to the parent columns they reference."""

    children: DataFrame
    parents: DataFrame
    columns: Mapping[str, str]


def build_mart_for_checks(feeds: Feeds, as_of: date) -> DataFrame:
    """Build the reconciliation mart with only the columns that the checks need."""
    return reconcile_feeds(feeds, as_of, customers=True, banks=True).select(
        *MART_KEY, *PROFILED_COLUMNS
    )


def profile_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Profile key uniqueness for each table, given a DataFrame of its key columns.

    Keys with a null component are counted but excluded from duplicate detection.
    """
    encoded_keys = {
        name: df.select(_encode_key(*df.columns)) for name, df in keys_by_table.items()
    }
    key_counts = (
        union_with_placeholders("table_name", encoded_keys)
        .groupBy("table_name", "key")
        .agg(F.sum("row_count").alias("row_count"))
    )
    row_count = F.col("row_count")
    is_null = F.isnull("key")
    is_duplicate = ~is_null & (row_count > 1)
    profile = key_counts.groupBy("table_name").agg(
        F.sum(row_count).alias("total_rows"),
        or_zero(F.sum(F.when(is_null, row_count))).alias("null_key_rows"),
        F.count_if(~is_null).alias("unique_keys"),
        F.count_if(is_duplicate).alias("duplicate_groups"),
        or_zero(F.sum(F.when(is_duplicate, row_count))).alias("duplicate_rows"),
        or_zero(F.max(F.when(~is_null, row_count))).alias("max_rows_per_key"),
    )
    status_conditions = {
        "NULL_KEYS": F.col("null_key_rows") > 0,
        "DUPLICATES": F.col("duplicate_groups") > 0,
    }
    return profile.withColumn("key_status", first_match(status_conditions, "VALID"))


def check_keys(feeds: Feeds, mart: DataFrame) -> DataFrame:
    """Profile the keys of each feed, the reconciliation mart and the customer dimension (DUNS number)."""
    keys_by_table = {
        name: feeds[name].select(*key_columns)
        for name, key_columns in FEED_KEYS.items()
    }
    keys_by_table["o2c_reconciliation"] = mart.select(*MART_KEY)
    keys_by_table["customer_dimension"] = get_current_customers(
        feeds["customer_master"]
    ).select("duns_number")
    return profile_keys(keys_by_table)


def profile_orphans(relationships: Mapping[str, Relationship]) -> DataFrame:
    """Count child rows with no parent in the same source system, per relationship and source system."""

    def select_keys(df: DataFrame, columns: Iterable[str], is_child: bool) -> DataFrame:
        return df.select(
            "source_system", _encode_key(*columns), F.lit(is_child).alias("is_child")
        )

    keys_by_relationship = {
        name: select_keys(rel.children, rel.columns.keys(), True).union(
            select_keys(rel.parents, rel.columns.values(), False)
        )
        for name, rel in relationships.items()
    }
    key_counts = (
        union_labelled("relationship", keys_by_relationship)
        .groupBy("relationship", "source_system", "key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.bool_and("is_child").alias("lacks_parent"),
        )
    )
    child_count = F.col("children")
    is_null = F.isnull("key")
    is_orphan = ~is_null & F.col("lacks_parent")
    orphan_count = or_zero(F.sum(F.when(is_orphan, child_count)))
    return (
        key_counts.where(child_count > 0)
        .groupBy("relationship", "source_system")
        .agg(
            F.sum(child_count).alias("child_rows"),
            or_zero(F.sum(F.when(is_null, child_count))).alias("null_rows"),
            orphan_count.alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            pct(orphan_count, F.sum(child_count)).alias("orphan_pct"),
            F.when(orphan_count > 0, "ORPHANS").otherwise("VALID").alias("fk_status"),
        )
    )


def check_referential_integrity(feeds: Feeds) -> DataFrame:
    """Profile orphaned rows for each foreign key relationship between the order-to-cash feeds."""
    orders = feeds["sales_orders"]
    invoices = feeds["invoices"]
    payments = feeds["payments"]
    customers = get_current_customers(feeds["customer_master"])
    terms, banks = (
        get_system_reference(feeds["reference_data"], ref_type)
        for ref_type in ("TERMS", "BANK")
    )
    return profile_orphans(
        {
            "order_customer": Relationship(
                orders, customers, {"customer_id": "customer_num_sk"}
            ),
            "invoice_order": Relationship(
                invoices, orders, {"order_id": "order_id", "order_line": "order_line"}
            ),
            "invoice_terms": Relationship(
                invoices, terms, {"payment_terms_code": "ref_code"}
            ),
            "payment_invoice": Relationship(
                payments,
                invoices,
                {"invoice_id": "invoice_id", "invoice_line": "invoice_line"},
            ),
            "payment_bank": Relationship(
                payments, banks, {"bank_account_id": "ref_code"}
            ),
        }
    )


def profile_nulls(df: DataFrame, null_conditions: Mapping[str, Column]) -> DataFrame:
    """Compute the count and rate of each named missing-value condition in a single scan."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count_if(is_missing).alias("null_count")
        )
        for name, is_missing in null_conditions.items()
    ]
    summary = df.agg(
        F.count("*").alias("total_rows"), F.array(*null_counts).alias("counts")
    )
    null_rate = pct("null_count", "total_rows")
    status = F.when(F.col("null_count") == 0, "COMPLETE").otherwise(
        below(null_rate, NULL_RATE_PCT, "CRITICAL")
    )
    return summary.select("total_rows", F.inline("counts")).select(
        "column_name",
        "total_rows",
        "null_count",
        null_rate.alias("null_rate_pct"),
        status.alias("quality_status"),
    )


def check_nulls(mart: DataFrame) -> DataFrame:
    """Profile nulls in the reconciliation mart, treating placeholder keys as missing."""
    null_conditions = {name: F.isnull(name) for name in PROFILED_COLUMNS}
    return profile_nulls(
        mart,
        {**null_conditions, "invoice_key": ~is_invoiced(), "payment_key": ~is_paid()},
    )


def enrichment_gaps(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count staged rows with no customer, payment terms or bank name after enrichment, per source system."""
    staged_by_attribute = {
        "customer_name": orders,
        "payment_terms_name": invoices,
        "bank_name": payments,
    }
    null_flags = {
        name: df.select("source_system", F.isnull(name).alias("is_missing"))
        for name, df in staged_by_attribute.items()
    }
    return (
        union_labelled("attribute", null_flags)
        .groupBy("attribute", "source_system")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if("is_missing").alias("missing_rows"),
            pct(F.count_if("is_missing"), F.count("*")).alias("missing_pct"),
        )
    )


def _encode_key(*columns: str) -> Column:
    """Encode a key as one string, or null if any part is null. Parts are length-prefixed to prevent collisions."""
    parts = [F.col(name).cast("string") for name in columns]
    return composite_key(
        *[token for part in parts for token in (F.octet_length(part), part)]
    ).alias("key")
