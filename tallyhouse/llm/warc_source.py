"""The ``warc`` data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

The reader bin-packs files into partitions of roughly equal size. It supports predicate pushdown on header columns:
filters are evaluated on each record's headers, and only the payloads of matching records are decompressed.
"""

import io
import logging
import operator
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_format import read_records, serialize_record, split_http
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.workers import ship_package

# Standard headers that are exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "record_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 5_000
_CORRUPTION_ERRORS = (EOFError, ValueError, zlib.error)


def register_warc(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves data sources through the calling thread's active session, which is unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    **options: str | int | bool,
) -> DataFrame:
    """Read records from a file, or all ``.warc`` and ``.warc.gz`` files under a directory; see ``WarcDataSource``.

    Header predicates in ``where`` are pushed down to the reader. Filters applied to the result are evaluated by Spark,
    so the DataFrame is safe to filter, union and self-join.
    """
    register_warc(spark)
    records = (
        spark.read.format("warc")
        .options(**options, pushdown=where is not None)
        .load(qualify_path(spark, path))
    )
    if where is None:
        return records
    # A filter Spark treats as nondeterministic is a pushdown barrier, so all scans of this load push the same filters.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: str | int) -> None:
    """Append records to a directory as new files; see ``WarcDataSource``."""
    register_warc(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(
        qualify_path(records.sparkSession, path)
    )


class WarcDataSource(datasource.DataSource):
    """Data source for reading and writing WARC files.

    The schema has the ``HEADER_COLUMNS``, ``content_length``, all ``headers``, ``http_head``, ``payload`` and ``file``.
    Missing headers are null. The payload is the body for HTTP messages and the whole block otherwise. On write, null
    payloads become empty and unknown columns are ignored.

    Read options: ``payloads`` (false reads headers only), ``partition_bytes``, and ``on_damage`` (``fail``, or ``skip``
    to log the corruption and continue with the next file). Write option: ``file_bytes``, the size at which a task rolls
    over to a new file. Files are not splittable, because record boundaries can't be distinguished from payload bytes.

    Predicate pushdown requires the ``pushdown`` option. Spark 4.1 shares one reader across all scans of a loaded
    DataFrame, so it is safe only if every scan pushes the same filters. ``read_warc`` guarantees this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        other_fields = "content_length long, headers map<string, string>, http_head string, payload binary, file string"
        return ", ".join([*(f"{name} string" for name in HEADER_COLUMNS), other_fields])

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to: write in append mode")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.location = _to_arrow_location(options["path"])
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", 16 * 2**20))
        self.skips_damage = options.get("on_damage", "fail") == "skip"
        self.pushdown = options.get("pushdown", "false").lower() == "true"
        self.schema = to_arrow_schema(schema)
        self.predicates: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.predicates = [
            predicate
            for predicate in filters
            if self.pushdown and _is_header_predicate(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self.predicates]

    def partitions(self) -> list[datasource.InputPartition]:
        file_system, path = FileSystem.from_uri(self.location)
        files = [file_system.get_file_info(path)]
        if files[0].type != FileType.File:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            FileSystem.from_uri(self.location)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(name.lower())
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                        "file": path,
                    }
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.predicates
                    ):
                        continue
                    if self.payloads and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_head"], row["payload"] = split_http(read_block())
                    elif self.payloads:
                        row["payload"] = read_block()
                    yield row
            except _CORRUPTION_ERRORS as error:
                if not self.skips_damage:
                    raise ValueError(f"{path} is damaged: {error}") from error
                logging.getLogger(__name__).warning(
                    "Skipping the rest of %s: %s", path, error
                )


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Write to staging files that readers ignore, and rename those of accepted task attempts on commit.

    Staging file names are prefixed with a random per-job token, so an aborted job deletes only its own files.
    """

    def __init__(self, options: Mapping[str, str]):
        self.location = _to_arrow_location(options["path"])
        self.file_bytes = int(options.get("file_bytes", 128 * 2**20))
        self.token = uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, output_dir = FileSystem.from_uri(self.location)
        file_system.create_dir(output_dir)
        records = (_encode_row(row) for batch in iterator for row in batch.to_pylist())
        staged_paths = []
        for first_record in records:
            staged_paths.append(
                f"{output_dir.rstrip('/')}/{self.token}-{uuid4().hex}.warc.gz.draft"
            )
            with file_system.open_output_stream(
                staged_paths[-1], compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, output_dir = FileSystem.from_uri(self.location)
        file_system.create_dir(output_dir)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(staged_path, staged_path.removesuffix(".draft"))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, output_dir = FileSystem.from_uri(self.location)
        for file in file_system.get_file_info(
            FileSelector(output_dir, allow_not_found=True)
        ):
            if file.base_name.startswith(self.token):
                file_system.delete_file(file.path)


def _encode_row(row: dict) -> bytes:
    if not all(
        row.get(column) for column in ("record_type", "record_id", "record_date")
    ):
        raise ValueError(
            "every WARC record needs a record_type, a record_id and a record_date"
        )
    headers = {
        name: row[column]
        for column, name in HEADER_COLUMNS.items()
        if row.get(column) is not None
    }
    reserved_names = {"content-length", *map(str.lower, headers)}
    headers |= {
        name: value
        for name, value in row.get("headers") or ()
        if value and name.lower() not in reserved_names
    }
    head = (
        f"{row['http_head']}\r\n\r\n".encode("latin-1", "replace")
        if row.get("http_head")
        else b""
    )
    return serialize_record(headers, head + (row.get("payload") or b""))


def _to_arrow_location(location: str) -> str:
    """Convert a Spark path or URI to the form that Arrow expects."""
    return (
        re.sub(r"^s3a:", "s3:", location)
        if re.match(r"\w+:/", location)
        else os.path.abspath(location)
    )


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate,
        (
            *_COMPARISONS,
            datasource.IsNull,
            datasource.IsNotNull,
            datasource.EqualNullSafe,
        ),
    )
    return is_supported and ".".join(predicate.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
    )


def _evaluate_predicate(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns null."""
    if isinstance(predicate, datasource.Not):
        return (
            None
            if (child_result := _evaluate_predicate(predicate.child, row)) is None
            else not child_result
        )
    value = row[predicate.attribute[0]]
    match predicate:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
