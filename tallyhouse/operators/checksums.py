"""Compare two large tables using bucketed checksums to avoid shuffling matching rows.

Rows are bucketed by key hash, and each bucket's checksum is the sum of its row hashes. The sums are independent of row
order and partitioning, and are partially aggregated before the shuffle. Mismatched buckets are subdivided, and only
rows in buckets that still differ are shuffled. The checksum collision probability is 1 in 2^64 per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_labelled
from tallyhouse.sources.files import materialize

# Each level scans both sides once. The first detects identical tables with only a few thousand sums per task.
BUCKET_BITS = (12, 28)
_SIDES = ("left", "right")


def find_mismatched_keys(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    bucket_bits: Sequence[int] = BUCKET_BITS,
) -> DataFrame:
    """Return one row per key whose row count or ``compare_cols`` values differ, using null-safe equality.

    ``left_rows`` and ``right_rows`` are the key's row counts. ``left`` and ``right`` are structs of the compared
    columns, or null if the key is missing on that side. For duplicate keys, each side reports one row, preferring rows
    that occur less often on the other side and breaking ties by greatest value. ``changed_columns`` is the sorted list
    of differing columns, and is empty if either side is missing. Both inputs should be cheap to rescan.
    """
    left, right = (df.select(*key_cols, *compare_cols) for df in (left, right))
    for bits in bucket_bits:
        buckets_df = materialize(
            differing_buckets(left, right, key_cols, bits), "differing-buckets"
        )
        if buckets_df.isEmpty():
            left, right = left.limit(0), right.limit(0)
            break
        left, right = (
            df.join(buckets_df, _bucket(key_cols, bits) == F.col("_bucket"), "semi")
            for df in (left, right)
        )

    def pick_representative_row(side: str, other_side: str) -> Column:
        count = F.col(f"{side}_rows")
        values = F.struct(*compare_cols)
        return F.max_by(
            values,
            F.when(count > 0, F.struct(count > F.col(f"{other_side}_rows"), values)),
        ).alias(side)

    row_counts_df = (
        _union_sides(left, right)
        .groupBy(*key_cols, *compare_cols)
        .agg(
            *[
                F.count_if(F.col("_side") == side).alias(f"{side}_rows")
                for side in _SIDES
            ]
        )
    )
    paired_df = row_counts_df.groupBy(*key_cols).agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES],
        pick_representative_row("left", "right"),
        pick_representative_row("right", "left"),
    )
    in_both = (F.col("left_rows") > 0) & (F.col("right_rows") > 0)
    changes = [
        F.when(in_both & ~paired_df.left[c].eqNullSafe(paired_df.right[c]), c)
        for c in sorted(compare_cols)
    ]
    diff_df = paired_df.withColumn(
        "changed_columns", F.array_compact(F.array(*changes))
    )
    return diff_df.where(
        (F.col("left_rows") != F.col("right_rows")) | (F.size("changed_columns") > 0)
    )


def differing_buckets(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], bits: int
) -> DataFrame:
    """Hash rows into ``2 ** bits`` buckets and return each ``_bucket`` whose row count or checksum differs."""
    # Include null flags because Spark's hash skips nulls, so (null, 1) would collide with (1, null).
    digest = F.xxhash64(
        *[part for name in left.columns for part in (F.isnull(name), F.col(name))]
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    terms = (
        F.lit(1),
        F.shiftright(digest, 32),
        F.shiftright(F.shiftleft(digest, 32), 32),
    )
    sign = F.when(F.col("_side") == "left", 1).otherwise(-1)
    buckets_df = (
        _union_sides(left, right)
        .groupBy(_bucket(key_cols, bits).alias("_bucket"))
        .agg(F.greatest(*[F.sum(sign * term) != 0 for term in terms]).alias("differs"))
    )
    return buckets_df.where("differs").select("_bucket")


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_labelled("_side", dict(zip(_SIDES, (left, right))))


def _bucket(key_cols: Sequence[str], bits: int) -> Column:
    """Return the leading bits of the key hash, so finer buckets nest within coarser ones."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - bits)
