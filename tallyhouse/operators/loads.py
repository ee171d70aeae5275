"""Incremental load patterns. Each creates the target table if needed and writes to it atomically.

Keyed loads read and rewrite only the partitions affected by the batch, so a key must never move between partitions.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import anti_join
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.specs import SchemaMismatch, schema_changes
from tallyhouse.sources.tables import Table

SchemaPolicy = Literal["fail", "append_new_columns"]
REFUSE, WIDEN = get_args(SchemaPolicy)
Origin = DataFrame | list[str] | None
_DRIFT_REPORT_SCHEMA = "column_name string, change string, old_type string, new_type string, policy string, accepted boolean"


def date_partitions(column: str, daily_from: date | None = None) -> Column:
    """Partition by month, then by day starting at ``daily_from``. Each partition value is its inclusive end date.

    Backfills therefore write a few large partitions, while recent days can be reloaded individually.
    """
    date_col = F.col(column)
    if daily_from is None:
        return F.last_day(date_col)
    return F.when(date_col >= daily_from, date_col).otherwise(
        F.least(F.last_day(date_col), F.lit(days_before(daily_from, 1)))
    )


def aging_partitions(column: str, live_from: date) -> Column:
    """Partition dates into expired (before ``live_from``), expiring (the rest of that year) and live (all later).

    A load that already rewrites all live rows then produces a few large files and stops rewriting expired days.
    Partition values are inclusive end dates, as in ``date_partitions``.
    """
    expired, expiring, live = days_before(live_from, 1).isoformat(), *live_partitions(
        live_from
    )
    return first_match(
        {
            end_date: F.col(column) <= F.lit(end_date).cast("date")
            for end_date in (expired, expiring)
        },
        live,
    )


def live_partitions(live_from: date) -> tuple[str, str]:
    """Return the partition values that ``aging_partitions`` assigns to dates on or after ``live_from``."""
    return date(live_from.year, 12, 31).isoformat(), date.max.isoformat()


def partitions_since(table: Table, start_date: date) -> list[str]:
    """Return the table's date or aging partitions that may contain dates on or after ``start_date``."""
    return [
        partition
        for partition in table.partitions()
        if partition >= start_date.isoformat()
    ]


def get_drift_report_table(table: Table) -> Table:
    """Return the table that logs schema drift between ``table`` and its incoming batches."""
    return Table(table.spark, f"{table.path}_schema_drift")


def conform_to_schema(
    table: Table, batch: DataFrame, policy: SchemaPolicy
) -> DataFrame:
    """Align a batch with the table schema or reject it, logging any differences to the drift report in both cases.

    'fail' rejects any difference. 'append_new_columns' adds new columns to the table and fills missing ones with null,
    but still rejects type changes.
    """
    if policy not in (REFUSE, WIDEN):
        raise ValueError(f"unknown schema policy {policy!r}")
    if not table.exists():
        return batch
    if changes := schema_changes(table.schema(), batch.schema):
        accepted = policy == WIDEN and all(
            change.change != "RETYPED" for change in changes
        )
        report_df = literal_rows(
            table.spark,
            [(*change, policy, accepted) for change in changes],
            _DRIFT_REPORT_SCHEMA,
        )
        get_drift_report_table(table).append(
            report_df.withColumn("table_version", F.lit(table.version().number))
        )
        if not accepted:
            raise SchemaMismatch(
                f"{table.path} refuses the batch: " + ", ".join(map(str, changes))
            )
        return table.read(partitions=()).unionByName(batch, allowMissingColumns=True)
    return batch.select(table.schema().names)


def append(table: Table, batch: DataFrame, policy: SchemaPolicy = REFUSE) -> None:
    """Append the batch without reading or rewriting existing rows."""
    table.append(conform_to_schema(table, batch, policy))


def get_high_water_mark(table: Table, column: str) -> date | None:
    """Return the maximum date in ``column``, scanning only the latest of the table's ``date_partitions``."""
    if not table.exists():
        return None
    return table.read(table.partitions()[-1:]).agg(F.max(column)).first()[0]


def insert_missing(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    policy: SchemaPolicy = REFUSE,
) -> None:
    """Append only rows whose key is not already in the table, making the load idempotent."""
    if not table.exists():
        return table.append(batch)
    with touched_partitions(table, conform_to_schema(table, batch, policy)) as (
        batch,
        partitions,
    ):
        table.append(missing_rows(table, batch, key_cols, partitions))


def missing_rows(
    table: Table, batch: DataFrame, key_cols: Sequence[str], partitions: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key does not exist in the given partitions.

    Existing keys are semi-joined to the batch first, so a small batch doesn't trigger a shuffle of the table.
    """
    if not table.exists():
        return batch
    existing_keys_df = (
        table.read(partitions)
        .select(*key_cols)
        .join(batch, list(key_cols), "left_semi")
    )
    return batch.join(existing_keys_df, list(key_cols), "left_anti").select(
        batch.columns
    )


def merge(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    update: Sequence[str] | None = None,
    policy: SchemaPolicy = REFUSE,
    origin: Origin = None,
) -> None:
    """Upsert a batch whose keys are unique and not null.

    Rows with new keys are inserted. Matched rows take the batch's ``update`` columns (all by default) and any columns
    that are new to the table. Other existing rows are unchanged. See ``touched_partitions`` for ``origin``.
    """
    if not table.exists():
        return table.replace(batch, origin if isinstance(origin, list) else ())
    with touched_partitions(table, conform_to_schema(table, batch, policy), origin) as (
        batch,
        partitions,
    ):
        existing_df = table.read(partitions)
        target_df = existing_df.withColumn("_stored", F.lit(True)).alias("old")
        source_df = batch.withColumn("_offered", F.lit(True)).alias("new")

        def merge_column(name: str) -> Column:
            if name in key_cols or name not in existing_df.columns:
                return F.col(name)
            use_source = (
                F.col("_offered")
                if update is None or name in update
                else F.col("_stored").isNull()
            )
            return (
                F.when(use_source, F.col(f"new.{name}"))
                .otherwise(F.col(f"old.{name}"))
                .alias(name)
            )

        table.replace(
            target_df.join(source_df, list(key_cols), "full").select(
                *map(merge_column, batch.columns)
            ),
            partitions,
        )


def delete_insert(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    policy: SchemaPolicy = REFUSE,
    origin: Origin = None,
) -> None:
    """Delete existing rows whose key appears in the batch, then insert the batch. Keys need not be unique."""
    if not table.exists():
        return table.append(batch)
    with touched_partitions(table, conform_to_schema(table, batch, policy), origin) as (
        batch,
        partitions,
    ):
        table.replace(
            union_all(
                [batch, anti_join(table.read(partitions), batch.select(*key_cols))]
            ),
            partitions,
        )


def reload_window(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    column: str,
    since: date,
    policy: SchemaPolicy = REFUSE,
) -> None:
    """Apply ``delete_insert`` to rows dated ``since`` or later. Requires ``date_partitions`` on ``column``."""
    if not table.exists():
        return table.append(batch)
    partitions = partitions_since(table, since)
    with cached(conform_to_schema(table, batch, policy)) as batch:
        retained_df = anti_join(
            table.read(partitions), batch.select(*key_cols), F.col(column) >= since
        )
        table.replace(union_all([batch, retained_df]), partitions)


def classify_load_changes(
    before_df: DataFrame, after_df: DataFrame, column: str
) -> DataFrame:
    """Classify each value of ``column`` as UNCHANGED, RELOADED, NEW or REMOVED after a load."""

    def summarize_load(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy(column).agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.max("loaded_at").alias(f"loaded_{suffix}"),
        )

    status_conditions = {
        "NEW": F.col("rows_before").isNull(),
        "REMOVED": F.col("rows_after").isNull(),
        "RELOADED": F.col("loaded_after") != F.col("loaded_before"),
    }
    joined_df = summarize_load(before_df, "before").join(
        summarize_load(after_df, "after"), column, "full"
    )
    return joined_df.withColumn(
        "load_status", first_match(status_conditions, "UNCHANGED")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a load. Lineage is preserved, so Spark can recover from executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def touched_partitions(
    table: Table, batch: DataFrame, origin: Origin = None
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the batch and the table partitions it affects.

    Finding the partitions evaluates the batch, so it is cached. To avoid both costs for a large batch, pass ``origin``:
    either a cheap-to-scan DataFrame covering the same partitions, or a list of every partition the batch may affect.
    """
    if isinstance(origin, list):
        yield batch, origin
    elif origin is not None or table.partition_by is None:
        yield batch, table.partitions_of(batch if origin is None else origin)
    else:
        with cached(batch):
            yield batch, table.partitions_of(batch)
