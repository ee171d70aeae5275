"""Helpers for reading landing-zone files and streaming them into a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_now
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """The input directory and trigger settings for file streams.

    With an ``interval``, such as '1 minute', a stream keeps running. Without one it processes available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.folder}/{feed}")

    def read_whole(
        self, spark: SparkSession, feed: str, metadata_schema: str
    ) -> DataFrame:
        """Stream a feed with the extra columns in ``metadata_schema``, reading all pending files in one micro-batch."""
        return spark.readStream.schema(
            f"{FEED_SCHEMAS[feed]}, {metadata_schema}"
        ).parquet(f"{self.folder}/{feed}")


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Warehouse], None],
    landing: Landing,
    warehouse: Warehouse,
    name: str,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, checkpointing alongside the tables so that both outlive the cluster."""
    return start_with_batch_id(
        stream,
        lambda batch, _, target: process_batch(batch, target),
        landing,
        warehouse,
        name,
    )


def start_with_batch_id(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int, Warehouse], None],
    landing: Landing,
    warehouse: Warehouse,
    name: str,
) -> StreamingQuery:
    """Like ``start``, but ``process_batch`` also receives the batch ID, which is stable across replays."""

    def run_batch(batch: DataFrame, batch_number: int) -> None:
        run = replace(warehouse.run, started_at=utc_now())
        process_batch(
            batch, batch_number, Warehouse(batch.sparkSession, warehouse.folder, run)
        )

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.folder}/progress/{name}")
        .trigger(**trigger)
        .start()
    )


def append_idempotent(
    table: Table, rows: DataFrame, batch_number: int, **metadata: str
) -> None:
    """Append a batch unless it is already committed. The batch ID and ``metadata`` are committed with the rows."""
    if int(table.notes().get("last_batch", -1)) < batch_number:
        table.replace(rows, partitions=(), last_batch=str(batch_number), **metadata)
