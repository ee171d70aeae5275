"""Joins that handle skewed keys.

None of these joins use a broadcast hint. Spark broadcasts a side smaller than
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import skew


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Perform a null-safe left outer, semi or anti join that lets adaptive query execution (AQE) split hot keys.

    AQE only splits a key if no adjacent aggregate or window relies on the same partitioning. Null-safe join keys
    ensure this by giving the join its own shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in on}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    ).drop(*key_aliases.values())


def lookup(
    df: DataFrame, dimension_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left join ``dimension_df`` to add its columns, which are null for unmatched rows."""
    return skew_aware_join(
        df,
        dimension_df if nulls_match else dimension_df.dropna(subset=list(on)),
        on,
        "left",
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match a row in ``keys_df`` on all of its columns."""
    return skew_aware_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, *conditions: Column) -> DataFrame:
    """Return rows with no match in ``keys_df``, joining on all of its columns and any extra ``conditions``."""
    return skew_aware_join(
        df, keys_df.distinct(), keys_df.columns, "left_anti", *conditions
    )


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` equals its global maximum. The filter is pushed down to the scan."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def salted_left_join(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    child_id_cols: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Left join parents to children, salting each key in ``hot_keys_df`` according to its ``salts`` count.

    AQE cannot split the right side of a left outer join, so hot keys are salted: the parent row is replicated once per
    salt, and each child joins to one replica.
    """
    if hot_keys_df is None:
        # Deduplication already partitioned and sorted the parents by key, so a broadcast would only add a job.
        return parents_df.join(children_df.hint("merge"), key, "left")
    num_salts = F.coalesce("salts", F.lit(1))
    replicated_df = lookup(parents_df, hot_keys_df, [key]).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = (
        lookup(children_df, hot_keys_df, [key])
        .withColumn("_salt", F.pmod(F.xxhash64(*child_id_cols), num_salts))
        .drop("salts")
    )
    # Hot keys always have children, so dropping unmatched replicas cannot lose a childless parent.
    is_unmatched_replica = F.col("salts").isNotNull() & F.col(child_id_cols[0]).isNull()
    return (
        replicated_df.join(salted_df, [key, "_salt"], "left")
        .where(~is_unmatched_replica)
        .drop("_salt", "salts")
    )


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: str, left_id_col: str
) -> DataFrame | None:
    """Perform a many-to-many inner join of two materialized DataFrames. Return None if no keys match.

    AQE detects skew from input size, so it misses keys with few input rows but high fan-out. This join counts output
    pairs per key first, then salts the left rows of each hot key and replicates its right rows for every salt.
    """
    salt_counts_df = skew.compute_salt_counts(left, right, key)
    if (max_salts := salt_counts_df.agg(F.max("salts")).first()[0]) is None:
        return None
    if max_salts == 1:
        return left.join(right, key)
    hot_keys_df = salt_counts_df.where(F.col("salts") > 1)
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = lookup(left, hot_keys_df, [key]).withColumn(
        "_salt", F.pmod(F.xxhash64(left_id_col), num_salts)
    )
    replicated_df = lookup(right, hot_keys_df, [key]).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # An explicit partition count stops AQE from coalescing the partitions based on their small input size.
    num_partitions = max(
        max_salts, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        salted_df.repartition(num_partitions, key, "_salt")
        .join(replicated_df, [key, "_salt"])
        .drop("salts", "_salt")
    )
