"""Helpers for time series pre-aggregated to one row per period, so window size is bounded by the number of periods."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def trailing_rows_window(
    count: int, order_col: str, *partition_cols: str, skip: int = 0
) -> WindowSpec:
    """Return a trailing window of ``count`` rows, ending ``skip`` rows before the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(-skip - count + 1, -skip)
    )


def trailing_days_window(
    count: int, date_col: str, *partition_cols: str, skip: int = 0
) -> WindowSpec:
    """Return a trailing window of ``count`` calendar days, ending ``skip`` days before the current row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-skip - count + 1, -skip)
    )


def fill_missing_days(daily_counts_df: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each missing day between the first and last dates."""
    next_date = F.lead(date_col).over(Window.orderBy(date_col))
    ranges_df = daily_counts_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), date_col)
    )
    days_df = ranges_df.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    count_cols = [name for name in daily_counts_df.columns if name != date_col]
    return days_df.select(
        F.col("_day").alias(date_col),
        *[
            F.when(F.col("_day") == F.col(date_col), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in count_cols
        ],
    )
