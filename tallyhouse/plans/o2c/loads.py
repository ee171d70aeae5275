"""Incremental loads that update the order-to-cash tables between daily builds.

Each load is a single idempotent run against a warehouse and returns the persisted table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before
from tallyhouse.operators import loads
from tallyhouse.plans.o2c import reconciliation, staging
from tallyhouse.plans.o2c.events import EVENT_KEY, build_document_events
from tallyhouse.session import changed_settings
from tallyhouse.settings import BUSINESS_DATE, RELOAD_DAYS
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import CREATION_COLUMNS, Warehouse

ALL_SOURCES = "ALL"
MERGED_MART = "o2c_reconciliation_merged"

# Order attributes and creation audit columns are set on insert and never updated by a merge.
_INSERT_ONLY_COLUMNS = (
    "source_system",
    "customer_id",
    "order_date",
    "order_amount",
    *CREATION_COLUMNS,
)


def get_merged_mart_table(warehouse: Warehouse, as_of: date) -> Table:
    return warehouse.table(
        MERGED_MART,
        partition_by=loads.aging_partitions("order_date", staging.history_start(as_of)),
    )


def merge_reconciliation(
    feeds: Feeds, warehouse: Warehouse, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Upsert the reconciliation mart by surrogate key.

    Rows are never deleted: once an invoice is paid, its NOT_PAID row remains alongside the new one, and its
    ``load_run_id`` identifies the last run that included it. The aging of open items changes on every run, so the
    entire staging window is rewritten. Older orders are in separate partitions that later runs don't read or rewrite.
    """
    batch = reconciliation.prepare_for_merge(
        reconciliation.reconcile_feeds(feeds, as_of)
    )
    batch = warehouse.stamp_created(batch, MERGED_MART)
    table = get_merged_mart_table(warehouse, as_of)
    start_date = staging.history_start(as_of)
    partitions = sorted(
        {*loads.partitions_since(table, start_date), *loads.live_partitions(start_date)}
    )
    # The surrogate key is derived from the three merge keys, and the batch is already partitioned by the first one.
    with changed_settings(
        feeds.spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        loads.merge(
            table,
            batch,
            reconciliation.MART_KEY,
            batch.drop(*_INSERT_ONLY_COLUMNS).columns,
            origin=partitions,
        )
    return table.read()


def append_events(
    feeds: Feeds,
    warehouse: Warehouse,
    as_of: date = BUSINESS_DATE,
    keep_late: bool = False,
) -> DataFrame:
    """Append events dated after the event log's high-water mark.

    Only new dates are scanned, so late-arriving and same-day events are missed. With ``keep_late``, all events are
    compared against the log and the missing ones are inserted.
    """
    table_name = "o2c_event_log"
    table = warehouse.table(
        table_name, partition_by=loads.date_partitions("event_date")
    )

    def build_events(since: date) -> DataFrame:
        return warehouse.stamp(
            build_document_events(*staging.deduplicate_documents(feeds, since)),
            table_name,
        )

    start_date = staging.history_start(as_of)
    if keep_late:
        loads.insert_missing(table, build_events(start_date), EVENT_KEY)
    else:
        watermark = loads.get_high_water_mark(table, "event_date")
        loads.append(
            table,
            build_events(
                max(start_date, watermark + timedelta(days=1))
                if watermark
                else start_date
            ),
        )
    return table.read()


def reload_daily_fact(
    feeds: Feeds,
    warehouse: Warehouse,
    as_of: date = BUSINESS_DATE,
    reload_days: int = RELOAD_DAYS,
) -> DataFrame:
    """Rebuild the last ``reload_days`` of the daily order fact; the first run backfills all history.

    The change classification for each order date is written to ``o2c_daily_fact_changes``.
    """
    table_name = "o2c_daily_fact"
    window_start = days_before(as_of, reload_days)
    table = warehouse.table(
        table_name,
        partition_by=loads.date_partitions("order_date", daily_from=window_start),
    )
    since = window_start if table.exists() else staging.history_start(as_of)
    batch = warehouse.stamp(
        reconciliation.build_daily_fact(*staging.deduplicate_documents(feeds, since)),
        table_name,
    )
    before_load = table.read() if table.exists() else batch.limit(0)
    loads.reload_window(table, batch, ["order_key"], "order_date", window_start)

    after_load = table.read()
    warehouse.publish(
        f"{table_name}_changes",
        loads.classify_load_changes(before_load, after_load, "order_date"),
    )
    return after_load


def reload_orders(
    feeds: Feeds,
    warehouse: Warehouse,
    as_of: date = BUSINESS_DATE,
    reload_source: str = ALL_SOURCES,
) -> DataFrame:
    """Reload the orders of one source system or, with ALL, insert only the orders missing from the fact table."""
    table_name = "o2c_orders_by_source"
    table = warehouse.table(table_name, partition_by=F.col("source_system"))

    def build_batch(orders: DataFrame) -> DataFrame:
        order_lines = staging.stage_orders(
            orders, feeds["customer_master"], staging.history_start(as_of)
        )
        return warehouse.stamp(order_lines, table_name)

    if reload_source == ALL_SOURCES:
        batch = build_batch(feeds["sales_orders"])
        loads.append(
            table,
            (
                batch.join(table.read(), "order_key", "left_anti")
                if table.exists()
                else batch
            ),
        )
    else:
        orders = feeds["sales_orders"].where(F.col("source_system") == reload_source)
        loads.delete_insert(table, build_batch(orders), ["order_key"], origin=orders)
    return table.read()
