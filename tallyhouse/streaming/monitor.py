"""Hourly load of each compute warehouse, from the stream of finished statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import hour_start
from tallyhouse.functions.tiers import above
from tallyhouse.operators import loads
from tallyhouse.plans.monitoring.capacity import filter_warehouse_statements
from tallyhouse.plans.monitoring.statements import failed
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Landing, start_with_batch_id

WINDOWS_TABLE = "streamed_warehouse_load"
QUEUE_ALERT_SECONDS = {"CRITICAL": 30, "HIGH": 10, "MEDIUM": 5}
_WINDOW_KEY = ("warehouse_name", "window_start")
_SUM_COLUMNS = ("query_count", "failed_count", "elapsed_ms", "queue_ms", "queue_count")
_LAST_BATCH_KEY = "last_batch"


def stream_warehouse_load(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Merge each micro-batch of statements into the stored hourly aggregates.

    A statement is logged when it ends but is windowed by its start time, which can be arbitrarily earlier, so no
    watermark is used. The stream is stateless: a late statement just causes its daily partition to be rewritten.
    """
    return start_with_batch_id(
        landing.read(warehouse.spark, "query_history"),
        add_statements,
        landing,
        warehouse,
        WINDOWS_TABLE,
    )


def add_statements(
    statements: DataFrame, batch_number: int, warehouse: Warehouse
) -> None:
    """Merge a batch into the hourly aggregates, committing its batch ID with the rows so that replays are skipped."""
    table = warehouse.table(WINDOWS_TABLE, partition_by=F.to_date("window_start"))
    if table.exists() and int(table.version().notes[_LAST_BATCH_KEY]) >= batch_number:
        return
    with loads.touched_partitions(table, _aggregate_by_hour(statements)) as (
        totals,
        days,
    ):
        if table.exists():
            grouped = totals.unionByName(
                table.read(days).select(totals.columns)
            ).groupBy(*_WINDOW_KEY)
            totals = grouped.agg(
                *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
                F.max("max_queue_ms").alias("max_queue_ms")
            )
        avg_queue_seconds = F.try_divide("queue_ms", "queue_count") / 1000
        queue_metrics = {
            "avg_queue_seconds": avg_queue_seconds,
            "queue_alert": above(avg_queue_seconds, QUEUE_ALERT_SECONDS),
        }
        table.replace(
            warehouse.stamp(totals.withColumns(queue_metrics), WINDOWS_TABLE),
            days,
            **{_LAST_BATCH_KEY: str(batch_number)}
        )


def read_windows(warehouse: Warehouse) -> DataFrame:
    """Read the hourly metrics, omitting the partial aggregates used only to merge later batches."""
    metric_columns = (
        "query_count",
        "failed_count",
        "elapsed_ms",
        "avg_queue_seconds",
        "max_queue_ms",
        "queue_alert",
    )
    return warehouse.read(WINDOWS_TABLE).select(*_WINDOW_KEY, *metric_columns)


def _aggregate_by_hour(statements: DataFrame) -> DataFrame:
    return (
        filter_warehouse_statements(statements)
        .groupBy("warehouse_name", hour_start("start_time").alias("window_start"))
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(failed()).alias("failed_count"),
            F.sum("total_elapsed_time").alias("elapsed_ms"),
            F.sum("queued_overload_time").alias("queue_ms"),
            F.count("queued_overload_time").alias("queue_count"),
            F.max("queued_overload_time").alias("max_queue_ms"),
        )
    )
