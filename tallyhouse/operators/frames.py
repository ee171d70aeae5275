"""Helpers for unioning and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.literals import literal_rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_with_placeholders(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like ``union_labelled``, adding a null placeholder row for each input.

    This allows many inputs to be aggregated in one shuffle without losing the empty ones. ``row_count`` is 0 for
    placeholders and 1 for all other rows.
    """
    spark = next(iter(dfs.values())).sparkSession
    placeholders_df = literal_rows(
        spark, [(name, 0) for name in dfs], f"{label_col} string, row_count int"
    )
    return union_all(
        [
            union_labelled(label_col, dfs).withColumn("row_count", F.lit(1)),
            placeholders_df,
        ]
    )


def combine_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the summaries' columns into one row per group. Each summary must have at most one row per group."""
    unioned_df = union_all(summaries)
    return unioned_df.groupBy(*by).agg(
        *[F.max(column).alias(column) for column in unioned_df.drop(*by).columns]
    )
