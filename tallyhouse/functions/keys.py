"""Business keys, surrogate keys and row hashes for change detection."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def composite_key(*columns: ColumnOrName) -> Column:
    """Concatenate the columns with '|'. The key is null if any column is, so an incomplete key never matches."""
    parts = [
        part
        for column in columns
        for part in (F.lit("|"), as_column(column).cast("string"))
    ]
    return F.concat(*parts[1:])


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the '|'-delimited columns, treating nulls as empty strings."""
    return _hash_columns(columns, "|", "")


def row_hash(*columns: ColumnOrName, null_text: str = "__NULL__") -> Column:
    """Return the MD5 hash of the '||'-delimited columns, for change detection. Hash decimals, never doubles."""
    return _hash_columns(columns, "||", null_text)


def date_key(day: ColumnOrName) -> Column:
    """Format a date as YYYYMMDD."""
    return F.date_format(day, "yyyyMMdd")


def _hash_columns(
    columns: Iterable[ColumnOrName], separator: str, null_text: str
) -> Column:
    string_columns = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_text))
        for column in columns
    ]
    return F.md5(F.concat_ws(separator, *string_columns))
