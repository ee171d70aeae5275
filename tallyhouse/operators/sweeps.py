"""Running sums, minima and maxima over a time series that is too large for a single task.

Each group is split into time buckets (bands). A window aggregate is computed within each band, then merged with the
carry-over from the other bands. The cross-band window sees only one summary row per band, so its size is bounded by
the time range rather than the row count.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import MICROS_PER_SECOND, floor_to_multiple
from tallyhouse.functions.numbers import or_zero

BAND_MICROS = 600 * MICROS_PER_SECOND
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda in_band, carry_over: or_zero(in_band) + or_zero(carry_over),
    "min": F.least,
    "max": F.greatest,
}


class Running(NamedTuple):
    """Specification of a running aggregate of ``value``. With ``backward``, it runs in descending time order."""

    function: Literal["sum", "min", "max"]
    value: ColumnOrName
    backward: bool = False


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
    band: int = BAND_MICROS,
    **figures: Running,
) -> DataFrame:
    """Add a column per aggregate in ``figures``, computed over the group's preceding rows (current row excluded).

    ``time_col`` must be a non-null integer column. Rows with the same time are ordered by ``ties``, regardless of the
    aggregate's direction. With no values to aggregate, sum returns 0 and min and max return null. Nulls in ``by`` are
    treated as regular grouping keys. ``df`` is evaluated twice.
    """

    def aggregate_preceding(
        spec: Running,
        value: ColumnOrName,
        partition_cols: Sequence[str],
        order_col: str,
        *tiebreakers: str,
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col) if spec.backward else F.asc(order_col), *tiebreakers
        )
        return _AGGREGATES[spec.function](value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    band_start = floor_to_multiple(time_col, band).alias("_band_start")
    band_totals = df.groupBy(*by, band_start).agg(
        *[
            _AGGREGATES[spec.function](spec.value).alias(name)
            for name, spec in figures.items()
        ]
    )
    carry_over_df = band_totals.select(
        F.struct(*by, "_band_start").alias("_band"),
        *[
            aggregate_preceding(spec, name, by, "_band_start").alias(f"_carried_{name}")
            for name, spec in figures.items()
        ],
    )
    running_cols = [
        _MERGE_FUNCTIONS[spec.function](
            aggregate_preceding(spec, spec.value, ["_band"], time_col, *ties),
            f"_carried_{name}",
        ).alias(name)
        for name, spec in figures.items()
    ]
    banded_df = df.withColumn("_band", F.struct(*by, band_start))
    return banded_df.join(carry_over_df, "_band", "left").select(
        *df.columns, *running_cols
    )
