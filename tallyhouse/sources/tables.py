"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are committed, and Spark cannot overwrite a
directory that it is reading. Each write therefore goes to a new directory, and a small version file, created last,
lists the directories in the table. Nothing is deleted, so in-flight scans can finish. Concurrent writers are not
supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.specs import TableSpec

_PARTITION_COLUMN = "table_partition"
_WHOLE_TABLE = "*"
# Writes to at most this many partitions produce well-sized files without a rebalance shuffle.
_FEW_PARTITIONS_THRESHOLD = 6


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, the data directories of each partition, and loader metadata (``notes``)."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned table, optionally partitioned by an expression. Incremental loads rewrite only affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None = None,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.partition_by = partition_by

    def last_version(self) -> int:
        """Return the latest version number, or 0 if none. Versions are contiguous, which allows an exponential search."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given table version, defaulting to the latest."""
        number = number or self.last_version()
        if not number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return TableVersion(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/versions/{number}.json")
            )
        )

    def schema(self) -> StructType:
        return StructType.fromJson(self.version().schema)

    def notes(self) -> dict[str, str]:
        """Return the loader metadata committed with the table, or an empty dict before the first write."""
        return self.version().notes if self.exists() else {}

    def partitions(self) -> list[str]:
        return sorted(self.version().folders) if self.exists() else []

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if self.partition_by is None:
            return [_WHOLE_TABLE]
        return [
            partition
            for (partition,) in rows.select(self._label()).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table or the given partitions. Later writes don't affect the result."""
        snapshot = self.version()
        schema = StructType.fromJson(snapshot.schema)
        paths = [
            f"{self.path}/{folder}"
            for partition, folders in snapshot.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return literal_rows(self.spark, [], schema.toNullable().toDDL())
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        self.replace(rows, partitions=())

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **metadata: str,
    ) -> None:
        """Overwrite the table or the given partitions, committing only after the rows are written and validated."""
        current = self.version() if self.exists() else TableVersion()
        is_unpartitioned = _WHOLE_TABLE in current.folders
        if (
            partitions is not None
            and current.folders
            and is_unpartitioned != (self.partition_by is None)
        ):
            raise ValueError(
                f"{self.path} must be opened with the partitioning that it was written with"
            )
        retained = (
            {}
            if partitions is None
            else {k: v for k, v in current.folders.items() if k not in partitions}
        )
        with self.spec.enforced(rows) if self.spec else nullcontext(rows) as validated:
            written = self._write(
                validated,
                regroup=not partitions or len(partitions) > _FEW_PARTITIONS_THRESHOLD,
            )
        updated = {
            partition: [*retained.get(partition, []), folder]
            for partition, folder in written.items()
        }
        snapshot = TableVersion(
            current.number + 1,
            rows.schema.jsonValue(),
            retained | updated,
            current.notes | metadata,
        )
        files.create_text_file(
            self.spark,
            f"{self.path}/versions",
            f"{snapshot.number}.json",
            json.dumps(asdict(snapshot)),
        )

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, f"{self.path}/versions/{number}.json")

    def _write(self, rows: DataFrame, regroup: bool) -> dict[str, str]:
        """Write rows to a new, uncommitted directory and return the relative path of each partition."""
        folder = f"data/{uuid4().hex}"
        location = f"{self.path}/{folder}"
        if self.partition_by is None:
            rows.write.parquet(location)
            return {_WHOLE_TABLE: folder}
        output = rows.withColumn(_PARTITION_COLUMN, self._label())
        if regroup:
            # Rebalance to avoid small files and to split large partitions across tasks.
            output = output.hint("rebalance", _PARTITION_COLUMN)
        output.write.partitionBy(_PARTITION_COLUMN).parquet(location)
        partition_dirs = [
            name
            for name in files.list_names(self.spark, location)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs}

    def _label(self) -> Column:
        """Sanitize the partition value for use as a directory name. Colliding values simply share a partition."""
        sanitized = F.regexp_replace(
            self.partition_by.cast("string"), r"[^\w-]|^$", "_"
        )
        return F.coalesce(sanitized, F.lit("-"))
