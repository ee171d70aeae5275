"""Ranks, running sums and exact percentiles over groups too large for one task.

A window function sorts each partition in a single task. These operators instead split the sort range into bands, sort
each band independently, and add offsets from the preceding bands. Only one summary row per band goes to a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import to_time_units
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.skew import sample_per_task


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, with the row number as the first column. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def magnitude_band(value: ColumnOrName) -> Column:
    """Bucket any number into a log-scale band about 0.1% wide. The band is non-decreasing in the value."""
    value = as_column(value).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)


def rank_rows(
    df: DataFrame,
    order_by: ColumnOrName,
    band: Column,
    within: Sequence[str] = (),
    ties_by: Sequence[str] = (),
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Rank rows within each group by a non-null value. ``band`` must be a non-decreasing function of that value.

    Adds ``row_position`` (1-based), ``row_rank`` (shared by ties), ``running_weight`` (including the current row),
    and the group-level ``group_rows``, ``group_weight`` and ``first_band``.
    """
    weight = F.lit(1) if weight is None else as_column(weight)
    banded_df = _split_large_bands(
        df.withColumns({"_order": as_column(order_by), "_band": band}), within, ties_by
    )
    bucket_cols = ["_band", "_stretch", "_piece"]
    bucket_key = F.struct(*within, *bucket_cols).alias("_cell")

    def sum_preceding(measure: str, *order_cols: str) -> Column:
        running_total = F.sum(measure).over(
            Window.partitionBy(*within).orderBy(*order_cols)
        )
        return running_total - F.sum(measure).over(
            Window.partitionBy(*within).orderBy(*order_cols).rangeBetween(0, 0)
        )

    group_window = Window.partitionBy(*within)
    offsets_df = (
        banded_df.groupBy(*within, *bucket_cols)
        .agg(F.count("*").alias("_rows"), F.sum(weight).alias("_weight"))
        .select(
            bucket_key,
            sum_preceding("_rows", *bucket_cols).alias("_rows_before"),
            sum_preceding("_weight", *bucket_cols).alias("_weight_before"),
            sum_preceding("_rows", "_band", "_stretch").alias("_smaller_before"),
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.sum("_weight").over(group_window).alias("group_weight"),
            F.min("_band").over(group_window).alias("first_band"),
        )
    )

    rank_window = Window.partitionBy("_cell").orderBy("_order")
    running_window = (
        Window.partitionBy("_cell")
        .orderBy("_order", *ties_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded_df.select("*", bucket_key)
        .join(offsets_df, "_cell", "left")
        .select(
            *df.columns,
            (F.col("_rows_before") + F.row_number().over(running_window)).alias(
                "row_position"
            ),
            (F.col("_weight_before") + F.sum(weight).over(running_window)).alias(
                "running_weight"
            ),
            (F.col("_smaller_before") + F.rank().over(rank_window)).alias("row_rank"),
            "group_rows",
            "group_weight",
            "first_band",
        )
    )


def _split_large_bands(
    banded_df: DataFrame, within: Sequence[str], ties_by: Sequence[str]
) -> DataFrame:
    """Split each band into numbered buckets at sampled boundaries, so even heavily tied rows are spread across tasks.

    Rows tied with a boundary get their own ``_stretch`` and share one rank, even across several ``_piece`` buckets.
    """
    band_key = [*within, "_band"]
    value = F.col("_order")
    sort_key = F.struct("_order", *ties_by)
    boundaries_df = (
        sample_per_task(banded_df, sort_key, 1)
        .groupBy(band_key)
        .agg(F.collect_set(sort_key).alias("_cuts"))
    )

    def count_boundaries(predicate: Callable[[Column], Column]) -> Column:
        return or_zero(F.array_size(F.filter("_cuts", predicate)))

    range_id = count_boundaries(lambda b: b["_order"] < value) + count_boundaries(
        lambda b: b["_order"] <= value
    )
    bucket_exprs = {
        "_stretch": range_id,
        "_piece": count_boundaries(lambda b: b <= sort_key),
    }
    return (
        lookup(banded_df, boundaries_df, band_key, nulls_match=True)
        .withColumns(bucket_exprs)
        .drop("_cuts")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated percentiles, one row per group. Nulls are ignored and all-null groups are omitted.

    Spark's ``percentile`` keeps a group's distinct values in memory, which is fine for day counts but not for amounts.
    """
    counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, F.col(value_col).alias("_value"))
        .count()
    )
    ranked_df = rank_rows(
        counts_df, "_value", magnitude_band("_value"), within=group_cols, weight="count"
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_weight") > position, F.col("_value"))).cast(
            "double"
        )

    def interpolate(quantile: float) -> Column:
        position = (F.col("group_weight") - 1) * quantile
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*group_cols).agg(
        *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
    )


def with_next_time(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add the timestamp of the group's first strictly later row matching ``condition``, or null. Uses minute bands."""
    minute = to_time_units("minute", time_col).alias("_minute")
    matching_time = F.when(condition, F.col(time_col))
    later_minutes_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_match_df = (
        df.groupBy(*group_cols, minute)
        .agg(F.min(matching_time).alias("_first"))
        .select(
            F.struct(*group_cols, "_minute").alias("_band"),
            F.min("_first").over(later_minutes_window).alias("_beyond"),
        )
    )
    micros = (
        (F.col(time_col) - F.to_date(time_col).cast("timestamp_ntz")).cast(
            "decimal(11,6)"
        )
        * 10**6
    ).cast("bigint")
    later_rows_window = (
        Window.partitionBy("_band")
        .orderBy(micros.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_band", F.struct(*group_cols, minute))
        .join(next_match_df, "_band", "left")
        .withColumn(
            output_col,
            F.coalesce(F.min(matching_time).over(later_rows_window), "_beyond"),
        )
        .drop("_band", "_beyond")
    )
