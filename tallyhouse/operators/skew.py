"""Data skew detection. Sampling only affects how work is partitioned, never the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

ROWS_PER_TASK = 500_000
_SAMPLED_ROWS_PER_TASK = 100
# Approximate lower bound on the stored size of a row with a unique ID.
_SMALLEST_ROW_BYTES = 16


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` are small enough for one task. Uses file sizes, so no Spark job runs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return input_bytes <= ROWS_PER_TASK * _SMALLEST_ROW_BYTES


def sample_per_task(rows: DataFrame, row_id: ColumnOrName, count: int) -> DataFrame:
    """Sample about ``count`` out of every ``ROWS_PER_TASK`` rows.

    Rows are selected by hashing their ID, so the sample is deterministic across evaluations and retries, and Spark
    pushes the filter down to the scan, before any deduplication.
    """
    return rows.where(F.abs(F.xxhash64(row_id) / 2.0**63) <= count / ROWS_PER_TASK)


def crowded_keys(child_df: DataFrame, key: str, child_id_col: str) -> DataFrame:
    """Return the hot keys estimated to have too many child rows for one join task, with their number of ``salts``.

    Each salt gets a tenth of ``ROWS_PER_TASK``, since several may hash to one task. Undetected keys are not salted.
    """
    sample_size = min(_SAMPLED_ROWS_PER_TASK, ROWS_PER_TASK)
    counts_df = (
        sample_per_task(child_df, child_id_col, sample_size)
        .dropna(subset=[key])
        .groupBy(key)
        .count()
    )
    return counts_df.where(F.col("count") > sample_size).select(
        key, F.ceil(F.col("count") * 10 / sample_size).alias("salts")
    )


def compute_salt_counts(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the number of ``salts`` for each key present on both sides: one per ``ROWS_PER_TASK`` joined rows."""
    keys_df = left_df.select(key, F.lit(True).alias("is_left")).union(
        right_df.select(key, F.lit(False))
    )
    pair_count = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    return (
        keys_df.dropna()
        .groupBy(key)
        .agg(F.ceil(pair_count / ROWS_PER_TASK).alias("salts"))
        .where(F.col("salts") > 0)
    )
