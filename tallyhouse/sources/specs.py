"""Schema contracts for published tables, and schema comparison."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not conform to the target table's columns, types or not-null constraints."""


class ColumnChange(NamedTuple):
    column_name: str
    change: str
    old_type: str | None
    new_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name} {self.change.lower()} ({self.old_type} -> {self.new_type})"


def schema_changes(
    old_schema: StructType, new_schema: StructType
) -> list[ColumnChange]:
    """Return the ADDED, REMOVED and RETYPED columns, ignoring column order and nullability."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old_schema, new_schema)
    )
    changes = []
    for name in old_types | new_types:
        if old_types.get(name) != new_types.get(name):
            change = (
                "ADDED"
                if name not in old_types
                else "REMOVED" if name not in new_types else "RETYPED"
            )
            changes.append(
                ColumnChange(name, change, old_types.get(name), new_types.get(name))
            )
    return changes


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema and its required (non-null) columns."""

    columns: str
    required: tuple[str, ...] = ()

    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    def extended(self, columns: str) -> "TableSpec":
        return TableSpec(f"{self.columns}, {columns}", self.required)

    @contextmanager
    def enforced(self, df: DataFrame) -> Iterator[DataFrame]:
        """Validate the schema eagerly and yield a DataFrame whose not-null checks run lazily during actions."""
        if changes := schema_changes(StructType.fromDDL(self.columns), df.schema):
            raise SchemaMismatch(
                "columns differ from those declared: " + ", ".join(map(str, changes))
            )
        error_messages = {
            name: f"the required column {name} holds nulls" for name in self.required
        }
        try:
            yield df.withColumns(
                {
                    name: F.coalesce(name, F.raise_error(msg))
                    for name, msg in error_messages.items()
                }
            )
        except SparkRuntimeException as error:
            if matched_message := next(
                (msg for msg in error_messages.values() if msg in str(error)), None
            ):
                raise SchemaMismatch(matched_message) from error
            raise
