"""Versioned history (type 2 slowly changing dimensions) from full extracts.

Any number of new extracts can be applied to the history in a single shuffle by key. A key has at most one row per
extract, so window size is bounded by the number of extract dates. Only the latest version of each key is read and
rewritten. Superseded versions are immutable and are appended to a separate partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.warehouse import Warehouse

EXTRACT_DATE = "extract_date"
_APPLIED_THROUGH = "applied_through"
_LATEST, _SUPERSEDED = "latest", "superseded"


@dataclass(frozen=True)
class CheckColumnsStrategy:
    """Open a new version when a ``compared`` column changes, and close it when its key is missing from an extract.

    ``active_flag`` names a boolean column that marks current versions as ACTIVE or INACTIVE.
    """

    key: tuple[str, ...]
    compared: tuple[str, ...]
    active_flag: str | None = None

    def is_superseded(self) -> Column:
        return F.isnotnull("valid_to") & F.isnull("deleted_at")

    def advance(
        self,
        history_df: DataFrame | None,
        extracts_df: DataFrame,
        dates: Sequence[date],
    ) -> DataFrame:
        # Number the extracts 1 to n. Existing open versions are step 0; closed ones get a null step and aren't compared.
        date_array = F.lit(list(dates)).cast("array<date>")
        df = extracts_df.withColumnRenamed(EXTRACT_DATE, "valid_from").withColumns(
            {
                "valid_to": F.lit(None).cast("date"),
                "_step": F.array_position(date_array, F.col("valid_from")),
            }
        )
        if history_df is not None:
            existing_df = history_df.withColumn(
                "_step", F.when(F.col("valid_to").isNull(), 0)
            )
            df = df.unionByName(existing_df, allowMissingColumns=True)

        key_window = Window.partitionBy(*self.key).orderBy("valid_from")
        step = F.col("_step")
        tracked_values = F.struct(*self.compared)

        def differs_from_neighbor(offset: int) -> Column:
            is_adjacent = F.lead(step, offset).over(key_window) == step + offset
            return ~F.coalesce(
                is_adjacent
                & (F.lead(tracked_values, offset).over(key_window) == tracked_values),
                F.lit(False),
            )

        end_date = F.coalesce("valid_to", F.get(date_array, step.cast("int")))
        versions_df = (
            df.withColumns(
                {
                    "_opens": differs_from_neighbor(-1),
                    "_closes": differs_from_neighbor(1),
                }
            )
            .where(F.col("_opens") | F.col("_closes"))
            .withColumn(
                "valid_to",
                F.when(F.col("_closes"), end_date).otherwise(
                    F.lead(end_date).over(key_window)
                ),
            )
            .where("_opens")
            .drop("_step", "_opens", "_closes")
        )

        is_current = F.col("valid_to").isNull()
        is_deleted = ~is_current & F.lead("valid_from").over(key_window).isNull()
        is_active = F.col(self.active_flag) if self.active_flag else F.lit(True)
        status_conditions = {
            "ACTIVE": is_current & is_active,
            "INACTIVE": is_current & ~is_active,
            "DELETED": is_deleted,
        }
        return versions_df.withColumns(
            {
                "is_current": is_current,
                "record_status": first_match(status_conditions, "HISTORICAL"),
                "deleted_at": F.when(is_deleted, F.col("valid_to")),
            }
        )


@dataclass(frozen=True)
class TimestampStrategy:
    """Open a new version when ``updated_at`` is later than the current version's. Missing keys stay open."""

    key: tuple[str, ...]
    updated_at: str

    def is_superseded(self) -> Column:
        return F.isnotnull("valid_to")

    def advance(
        self,
        history_df: DataFrame | None,
        extracts_df: DataFrame,
        dates: Sequence[date],
    ) -> DataFrame:
        df = (
            extracts_df.dropna(subset=[self.updated_at])
            .withColumnRenamed(EXTRACT_DATE, "captured_on")
            .withColumn("valid_from", F.col(self.updated_at))
        )
        if history_df is not None:
            df = df.unionByName(history_df, allowMissingColumns=True)
        key_window = Window.partitionBy(*self.key).orderBy("captured_on")
        prev_valid_from = F.max("valid_from").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_opens",
                prev_valid_from.isNull() | (F.col("valid_from") > prev_valid_from),
            )
            .where("_opens")
            .drop("_opens")
            .withColumn("valid_to", F.lead("valid_from").over(key_window))
        )


Strategy = CheckColumnsStrategy | TimestampStrategy


def apply_extracts(
    warehouse: Warehouse,
    table_name: str,
    extracts_df: DataFrame,
    strategy: Strategy,
    spec: TableSpec | None = None,
    dates: Sequence[date] | None = None,
) -> None:
    """Apply the extracts for ``dates`` (all by default) that are newer than the last applied extract.

    Older extracts are neither required nor read.
    """
    table = warehouse.table(
        table_name,
        spec,
        F.when(strategy.is_superseded(), _SUPERSEDED).otherwise(_LATEST),
    )
    history_df, last_applied, overwrite_partitions = None, date.min, [_LATEST]
    if table.exists():
        if _LATEST not in table.partitions():
            # Rewrite an unpartitioned history table in full to partition it.
            overwrite_partitions = None
        history_df, last_applied = table.read(overwrite_partitions), date.fromisoformat(
            table.version().notes[_APPLIED_THROUGH]
        )
        extracts_df = extracts_df.where(
            F.col(EXTRACT_DATE) > F.lit(last_applied.isoformat()).cast("date")
        )
    pending_dates = [
        day
        for day in (get_extract_dates(extracts_df) if dates is None else dates)
        if day > last_applied
    ]
    if history_df is not None and not pending_dates:
        return
    pending_df = extracts_df.where(F.col(EXTRACT_DATE).isin(pending_dates))
    if history_df is None:
        # All versions share the same load metadata, so add it after the shuffle.
        versions_df = warehouse.stamp(
            strategy.advance(None, pending_df, pending_dates), table_name
        )
    else:
        versions_df = strategy.advance(
            history_df, warehouse.stamp(pending_df, table_name), pending_dates
        )
    table.replace(
        versions_df.withColumn(
            "version_id", surrogate_key(*strategy.key, "valid_from")
        ),
        overwrite_partitions,
        **{_APPLIED_THROUGH: max(pending_dates, default=last_applied).isoformat()},
    )


def update_history(
    warehouse: Warehouse, table_name: str, extracts_df: DataFrame, strategy: Strategy
) -> DataFrame:
    """Apply pending extracts to a history table and return the updated history.

    The latest extract is committed separately, so earlier extracts remain applied if it fails.
    """
    dates = get_extract_dates(extracts_df)
    if dates[:-1]:
        apply_extracts(warehouse, table_name, extracts_df, strategy, dates=dates[:-1])
    apply_extracts(warehouse, table_name, extracts_df, strategy, dates=dates[-1:])
    return warehouse.read(table_name)


def get_extract_dates(extracts_df: DataFrame) -> list[date]:
    return sorted(
        day for (day,) in extracts_df.select(EXTRACT_DATE).distinct().collect()
    )


def join_version_as_of(
    df: DataFrame, history_df: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Point-in-time join each row to the version valid on its ``date_col``, with nulls if there is none."""
    has_started = F.col("valid_from") <= F.col(date_col)
    has_not_ended = F.isnull("valid_to") | (F.col(date_col) < F.col("valid_to"))
    return skew_aware_join(df, history_df, key_cols, "left", has_started, has_not_ended)
