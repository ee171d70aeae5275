"""Audit column, freshness and schema drift checks for warehouse tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import any_null
from tallyhouse.functions.dates import instant, count_time_boundaries
from tallyhouse.functions.tiers import up_to
from tallyhouse.operators import loads
from tallyhouse.operators.frames import union_labelled
from tallyhouse.operators.schema_drift import diff_column_snapshots, column_snapshot
from tallyhouse.sources.specs import schema_changes
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, Warehouse

AGE_HOURS = {"FRESH": 24, "WARNING": 48}
COLUMN_SNAPSHOTS = "column_snapshots"


def audit_tables(
    warehouse: Warehouse, table_names: Iterable[str], arrivals: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per table with row counts, audit metrics, freshness and schema changes in its latest version.

    ``arrivals`` is a single column of source arrival timestamps. ``latency_minutes`` is the time from the latest
    arrival to the table's last load, and is negative if source rows arrived after that load.
    """

    def audit_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        df = table.read()
        previous_schema = StructType.fromJson(
            table.version(max(1, table.last_version() - 1)).schema
        )
        changes = ", ".join(map(str, schema_changes(previous_schema, table.schema())))
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_if(any_null(*AUDIT_COLUMNS)).alias("unstamped_rows"),
            F.count_distinct("load_run_id").alias("distinct_runs"),
            F.max("loaded_at").alias("last_load"),
            F.lit(len(df.columns)).alias("column_count"),
            F.md5(F.lit(df.schema.simpleString())).alias("schema_signature"),
            F.lit(changes or None).cast("string").alias("schema_changes"),
        )

    last_arrival = arrivals.agg(F.max(*arrivals.columns)).scalar()
    return union_labelled(
        "model_name", {name: audit_table(name) for name in table_names}
    ).withColumns(
        {
            "latency_minutes": count_time_boundaries(
                "minute", last_arrival, "last_load"
            ),
            "freshness_status": up_to(
                count_time_boundaries("hour", "last_load", instant(now)),
                AGE_HOURS,
                "STALE",
            ),
        }
    )


def snapshot_columns(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> int:
    """Append a snapshot of the tables' column paths and return the new snapshot ID."""
    snapshot_table = warehouse.table(COLUMN_SNAPSHOTS)
    snapshot_id = snapshot_table.last_version() + 1
    column_paths = (
        column_snapshot(tables)
        .withColumn("snapshot_id", F.lit(snapshot_id))
        .hint("rebalance")
    )
    loads.append(snapshot_table, warehouse.stamp(column_paths, COLUMN_SNAPSHOTS))
    return snapshot_id


def detect_column_drift(warehouse: Warehouse, snapshot_id: int) -> DataFrame:
    """Diff each table in a snapshot against its most recent prior snapshot. If it has none, all columns are ADDED."""
    snapshots = warehouse.read(COLUMN_SNAPSHOTS)
    id_col = F.col("snapshot_id")
    current = snapshots.where(id_col == snapshot_id)
    prior = snapshots.where(id_col < snapshot_id).join(
        current.select("table_name"), "table_name", "left_semi"
    )
    recency_rank = F.rank().over(
        Window.partitionBy("table_name").orderBy(id_col.desc())
    )
    return diff_column_snapshots(
        prior.withColumn("age", recency_rank).where(F.col("age") == 1), current
    )
