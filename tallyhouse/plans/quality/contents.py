"""Row-level reconciliation of a stored table against its sources, and repair of mismatched rows.

Unlike comparing counts and totals, this also detects differences that cancel out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tiers import first_match
from tallyhouse.operators import loads
from tallyhouse.operators.checksums import find_mismatched_keys
from tallyhouse.operators.joins import semi_join, anti_join, lookup
from tallyhouse.plans.o2c.reconciliation import AMOUNTS, MART_KEY
from tallyhouse.sources.files import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, CREATION_COLUMNS

MART_COMPARE_COLUMNS = (
    "order_date",
    *AMOUNTS,
    "outstanding_amount",
    "reconciliation_status",
    "payment_timing",
)
_LAST_REPAIR_KEY = "last_repair"


def diff_rows(
    stored_df: DataFrame,
    fresh_df: DataFrame,
    key_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the keys that are MISSING, EXTRA, CHANGED or REPEATED (row counts differ) in the stored data.

    The ``stored`` and ``fresh`` output columns hold each side's compared values. ``fresh_df`` is materialized once.
    """
    return _compute_diff(
        stored_df,
        materialize(fresh_df.select(*key_columns, *compare_columns), "fresh-rows"),
        key_columns,
        compare_columns,
    )


def diff_mart(stored_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Run ``diff_rows`` on the reconciliation mart and include each side's outstanding amount."""
    outstanding_columns = [
        F.col(f"{side}.outstanding_amount").alias(f"{side}_outstanding")
        for side in ("stored", "fresh")
    ]
    diff_df = diff_rows(stored_df, fresh_df, MART_KEY, MART_COMPARE_COLUMNS)
    return diff_df.select(
        *MART_KEY, "difference", "changed_columns", *outstanding_columns
    )


def repair_table(
    table: Table,
    fresh_df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    since: date,
) -> None:
    """Atomically insert, replace or delete the rows of each key that differs from ``fresh_df`` in non-audit columns.

    The table must have date or aging partitions on the non-null ``date_column``, and ``fresh_df`` must contain all
    expected rows from ``since`` onward. Older rows are kept unless their key has moved into that range. Matching rows
    keep all audit columns, and changed rows keep their creation columns. No new version is written if nothing differs.

    The diff is logged first, under a repair ID that is then committed with the table. A repair interrupted between
    these steps is therefore excluded from ``read_applied_repairs``, and the next repair overwrites its log partition.
    """
    fresh_df = materialize(
        loads.conform_to_schema(table, fresh_df, loads.REFUSE), "fresh-rows"
    )
    stored_df = table.read(loads.partitions_since(table, since)).where(
        F.col(date_column) >= since
    )
    repair_id = str(_last_repair_id(table) + 1)
    repair_log = _repair_log_table(table)
    diff_df = _compute_diff(
        stored_df,
        fresh_df,
        key_columns,
        fresh_df.drop(*key_columns, *AUDIT_COLUMNS, *CREATION_COLUMNS).columns,
    )
    repair_log.replace(
        diff_df.select(F.lit(int(repair_id)).alias("repair_id"), "*"), [repair_id]
    )
    if repair_id not in repair_log.partitions():
        return

    mismatched_keys = repair_log.read([repair_id]).select(*key_columns)
    creation_audit = F.min(F.struct("created_at", "created_run")).alias("_creation")
    outdated_df = (
        semi_join(table.read(), mismatched_keys)
        .groupBy(*key_columns)
        .agg(creation_audit, F.min(date_column).alias("_first_day"))
    )
    outdated_df = materialize(outdated_df, "outdated-rows")
    earliest_date = outdated_df.agg(F.min("_first_day")).first()[0]
    partitions_to_rewrite = (
        loads.partitions_since(table, earliest_date) if earliest_date else []
    )
    repaired_df = lookup(
        semi_join(fresh_df, mismatched_keys), outdated_df, key_columns, nulls_match=True
    ).withColumns(
        {name: F.coalesce(F.col("_creation")[name], name) for name in CREATION_COLUMNS}
    )
    output_df = repaired_df.select(fresh_df.columns).unionByName(
        anti_join(table.read(partitions_to_rewrite), mismatched_keys)
    )
    table.replace(output_df, partitions_to_rewrite, **{_LAST_REPAIR_KEY: repair_id})


def read_applied_repairs(table: Table) -> DataFrame:
    """Return the differences fixed by each committed repair, identified by a sequential ``repair_id``."""
    return (
        _repair_log_table(table)
        .read()
        .where(F.col("repair_id") <= _last_repair_id(table))
    )


def _compute_diff(
    stored_df: DataFrame,
    fresh_df: DataFrame,
    key_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    mismatches = find_mismatched_keys(stored_df, fresh_df, key_columns, compare_columns)
    diff_conditions = {
        "MISSING": F.col("left_rows") == 0,
        "EXTRA": F.col("right_rows") == 0,
        "CHANGED": F.size("changed_columns") > 0,
    }
    value_columns = F.col("left").alias("stored"), F.col("right").alias("fresh")
    return mismatches.select(
        *key_columns,
        first_match(diff_conditions, "REPEATED").alias("difference"),
        "changed_columns",
        *value_columns,
    )


def _repair_log_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}_repairs", partition_by=F.col("repair_id"))


def _last_repair_id(table: Table) -> int:
    return int(table.notes().get(_LAST_REPAIR_KEY, 0))
