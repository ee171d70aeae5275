"""Helpers for running Arrow functions on executors in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import get_run_offsets
from tallyhouse.sources.workers import ship_package

BATCH_BYTES = 2 * 2**20


def to_pyarrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields each output batch as one array per column."""
    ship_package(df.sparkSession)
    schema = to_pyarrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(arrays), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``batch_bytes`` of text plus one document, keeping texts whole."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        n_slices = -(-end_offsets[-1] // batch_bytes)
        for start, end in pairwise(
            get_run_offsets((end_offsets - 1) * n_slices // end_offsets[-1])
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to arrays of texts, returning ``doc_id`` and the ``schema_ddl`` columns for each input row."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches, batch_bytes):
            yield batch["doc_id"], *func(batch["text"])

    return map_batches(
        select_texts(docs), process_partition, f"doc_id long, {schema_ddl}"
    )
