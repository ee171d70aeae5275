"""Streaming updates to the reconciliation mart as payments arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import loads
from tallyhouse.operators.joins import anti_join
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.o2c.reconciliation import (
    NOT_PAID,
    is_invoiced,
    is_paid,
    reconcile,
    with_cycle_metrics,
    with_payment_timing,
)
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, Warehouse
from tallyhouse.streaming.runner import Landing, start

MART_TABLE = "streamed_reconciliation"
# The mart before any payments are applied. It has exactly one row per invoice, however many payments arrive.
UNPAID = "streamed_reconciliation_unpaid"
_UNPAID_BUCKETS = 4_096
_PAYMENT_COLUMNS = ("payment_key", "payment_date", "payment_amount")


def stream_payments(
    landing: Landing, feeds: Feeds, warehouse: Warehouse, as_of: date = BUSINESS_DATE
) -> StreamingQuery:
    """Upsert incoming payments into the mart. The first run initializes it from the feeds with no payments applied."""
    spark = warehouse.spark
    start_date = staging.history_start(as_of)
    mart_table = _mart_table(warehouse)
    unpaid_table = _unpaid_table(warehouse)
    if not unpaid_table.exists():
        orders = staging.deduplicate_orders(feeds["sales_orders"], start_date)
        invoices = staging.stage_invoices(
            feeds["invoices"], feeds["reference_data"], start_date
        )
        empty_payments = staging.conform_payments(
            literal_rows(spark, [], FEED_SCHEMAS["payments"]), start_date
        )
        unpaid_table.replace(
            warehouse.stamp(reconcile(orders, invoices, empty_payments, as_of), UNPAID)
        )
    if not mart_table.exists():
        mart_table.replace(warehouse.stamp(warehouse.read(UNPAID), MART_TABLE))
    payments = staging.conform_payments(landing.read(spark, "payments"), start_date)
    return start(
        payments, partial(apply_payments, as_of=as_of), landing, warehouse, MART_TABLE
    )


def apply_payments(payments: DataFrame, warehouse: Warehouse, as_of: date) -> None:
    """Insert a row for each new payment that matches an invoice, and delete that invoice's NOT_PAID row.

    The invoice lookup reads only the buckets that the payments hash to. Paid rows are append-only, and are deduplicated
    against the keys stored for their payment months. Only the open-invoice partitions of the affected order months are
    rewritten.
    """
    mart_table = _mart_table(warehouse)
    unpaid_table = _unpaid_table(warehouse)
    invoices = (
        unpaid_table.read(unpaid_table.partitions_of(payments))
        .drop(*AUDIT_COLUMNS)
        .where(is_invoiced())
    )
    distinct_payments = payments.select(
        "invoice_key", *_PAYMENT_COLUMNS, "cleared_flag"
    ).distinct()
    matched = invoices.drop(*_PAYMENT_COLUMNS).join(distinct_payments, "invoice_key")
    paid_rows = warehouse.stamp(
        with_payment_timing(with_cycle_metrics(matched), as_of).select(
            invoices.columns
        ),
        MART_TABLE,
    )
    with loads.touched_partitions(mart_table, paid_rows) as (
        paid_rows,
        paid_partitions,
    ):
        if not paid_partitions:
            return
        open_partitions = mart_table.partitions_of(
            paid_rows.withColumn("payment_key", F.lit(NOT_PAID))
        )
        open_invoices = anti_join(
            mart_table.read(open_partitions), paid_rows.select("invoice_key")
        )
        new_rows = loads.missing_rows(
            mart_table, paid_rows, ["payment_key"], paid_partitions
        )
        mart_table.replace(new_rows.unionByName(open_invoices), open_partitions)


def _unpaid_table(warehouse: Warehouse) -> Table:
    """Return the unpaid table, hash-partitioned by invoice key prefix.

    The prefix omits the line number and the last six characters of the ID, so consecutively numbered invoices share a
    bucket and a batch of recent payments reads only a few buckets.
    """
    key_prefix = F.regexp_replace("invoice_key", r"[^|]{0,6}\|[^|]*$", "")
    return warehouse.table(
        UNPAID, partition_by=F.pmod(F.xxhash64(key_prefix), F.lit(_UNPAID_BUCKETS))
    )


def _mart_table(warehouse: Warehouse) -> Table:
    """Return the mart table, partitioned by status and month: payment month if paid, otherwise order month."""
    status = F.when(is_paid(), "paid").when(is_invoiced(), "open").otherwise("unbilled")
    partition_date = F.when(is_paid(), F.col("payment_date")).otherwise(
        F.col("order_date")
    )
    return warehouse.table(
        MART_TABLE, partition_by=F.concat_ws("-", status, F.last_day(partition_date))
    )
