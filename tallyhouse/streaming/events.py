"""Streaming load of the order-to-cash event log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import loads
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.o2c.events import EVENT_KEY, build_document_events
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Landing, start

EVENT_LOG = "streamed_events"


def stream_events(
    landing: Landing, warehouse: Warehouse, as_of: date = BUSINESS_DATE
) -> StreamingQuery:
    """Append each order, invoice and payment event exactly once, however late it or a duplicate arrives.

    A watermark would evict old keys, and state would grow unbounded without one. Each batch is instead deduplicated
    against the stored log, reading only the monthly partitions that its events fall into.
    """
    spark = warehouse.spark
    start_date = staging.history_start(as_of)
    events = build_document_events(
        staging.conform_orders(landing.read(spark, "sales_orders"), start_date),
        staging.conform_invoices(landing.read(spark, "invoices"), start_date),
        staging.conform_payments(landing.read(spark, "payments"), start_date),
    )
    return start(events, log_new_events, landing, warehouse, EVENT_LOG)


def log_new_events(events: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.table(EVENT_LOG, partition_by=loads.date_partitions("event_date"))
    loads.insert_missing(
        table,
        warehouse.stamp(events.dropDuplicates(list(EVENT_KEY)), EVENT_LOG),
        EVENT_KEY,
    )
