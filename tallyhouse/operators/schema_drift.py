"""Create and compare schema snapshots, which have one row per column path, including nested fields.

Paths use dot notation and traverse arrays, as in ``models.status``. Maps have ``key`` and ``value`` fields. Names
containing a dot are quoted with backticks. Snapshots do not track nullability.
"""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators.frames import union_labelled

_PATHS_SCHEMA = "array<struct<column_path: string, parent_path: string, data_type: string, position: int>>"
_PATH_KEY = ["table_name", "column_path", "parent_path"]


def column_snapshot(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each path's type, position among its siblings, signature and non-null count, scanning each table once."""

    def profile_columns(df: DataFrame) -> DataFrame:
        paths, counts = zip(*_walk_fields(df.schema))
        columns = F.from_json(F.lit(json.dumps(paths)), _PATHS_SCHEMA).alias(
            "path"
        ), F.array(*counts).alias("filled_values")
        return df.agg(F.arrays_zip(*columns).alias("paths"))

    profiles_df = union_labelled(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )
    flattened_df = profiles_df.select("table_name", F.inline("paths")).toDF(
        "table_name", "path", "filled_values"
    )
    signature = surrogate_key("table_name", "column_path", "data_type", "position")
    return flattened_df.select("table_name", "path.*", "filled_values").withColumn(
        "signature", signature
    )


def diff_column_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each path in either snapshot as ADDED, DROPPED, RETYPED, MOVED or UNCHANGED, in that precedence.

    A path is MOVED if its rank changes among the siblings present in both snapshots, so adding or dropping a column
    doesn't mark subsequent columns as moved.
    """

    def prefix_columns(
        snapshot_df: DataFrame, prefix: str, *extra_cols: str
    ) -> DataFrame:
        renames = {"data_type": f"{prefix}_type", "position": f"{prefix}_position"}
        return snapshot_df.select(*_PATH_KEY, *renames, *extra_cols).withColumnsRenamed(
            renames
        )

    is_added = F.col("old_type").isNull()
    is_dropped = F.col("new_type").isNull()
    sibling_window = Window.partitionBy(
        "table_name", "parent_path", is_added | is_dropped
    )
    old_rank, new_rank = (
        F.rank().over(sibling_window.orderBy(position))
        for position in ("old_position", "new_position")
    )
    change_conditions = {
        "ADDED": is_added,
        "DROPPED": is_dropped,
        "RETYPED": F.col("old_type") != F.col("new_type"),
        "MOVED": old_rank != new_rank,
    }
    return (
        prefix_columns(old_df, "old")
        .join(prefix_columns(new_df, "new", "filled_values"), _PATH_KEY, "full")
        .select(
            "table_name",
            "column_path",
            "old_type",
            "new_type",
            "old_position",
            "new_position",
            first_match(change_conditions, "UNCHANGED").alias("change_type"),
            "filled_values",
        )
    )


def _walk_fields(
    schema: StructType, parent_path: str = "", parent_structs: Column | None = None
) -> Iterator[tuple[dict, Column]]:
    """Yield each path's metadata and non-null count expression. ``parent_structs`` holds a row's enclosing structs."""
    for position, field in enumerate(schema, 1):
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        path = (parent_path and f"{parent_path}.") + (
            quoted_name if "." in field.name else field.name
        )
        field_type = field.dataType
        values = F.array_compact(
            F.array(quoted_name)
            if parent_structs is None
            else parent_structs.getField(field.name)
        )
        type_name = (
            field_type.typeName()
            if isinstance(field_type, (ArrayType, MapType, StructType))
            else field_type.simpleString()
        )
        count = (
            F.count(quoted_name)
            if parent_structs is None
            else or_zero(F.sum(F.size(values)))
        )
        yield {
            "column_path": path,
            "parent_path": parent_path,
            "data_type": type_name,
            "position": position,
        }, count

        while isinstance(field_type, (ArrayType, MapType)):
            if isinstance(field_type, MapType):
                values = F.transform(values, F.map_entries)
                field_type = ArrayType(
                    StructType()
                    .add("key", field_type.keyType)
                    .add("value", field_type.valueType)
                )
            values = F.array_compact(F.flatten(values))
            field_type = field_type.elementType
        if isinstance(field_type, StructType):
            yield from _walk_fields(field_type, path, values)
