"""Test every corpus query on deliberately corrupted sample tables: nulls, duplicate IDs and conflicting columns."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.corpora import documents, generate_prose

TABLE_KEYS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
    "benchmark": "item_id",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "node",
    "row",
    "rest",
    "score",
    "kept",
    "fingerprint",
    "point",
    "words",
    "length",
    "payload",
)


@pytest.fixture(scope="module")
def dirty_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("dirty")
    for name, key in TABLE_KEYS.items():
        clean_table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = clean_table.to_pylist()
        rows_with_nulls = [
            row | {column: None}
            for column in clean_table.column_names
            for row in rows[:3]
        ]
        duplicate_id_rows = [row | {key: rows[0][key]} for row in rows[::3]]
        dirty_table = pa.Table.from_pylist(
            [*rows, *rows[:5], *rows_with_nulls, *duplicate_id_rows, {}],
            clean_table.schema,
        )
        for column in CONFLICTING_COLUMNS:
            dirty_table = dirty_table.append_column(
                column, pa.repeat("extra", len(dirty_table))
            )
        pq.write_table(dirty_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.bpe_round_trip, "documents"),
        (queries.document_toxicity, "documents"),
        (queries.document_licenses, "documents"),
        (queries.document_likelihood, "documents"),
        (queries.document_quality, "documents"),
        (queries.page_archive_round_trip, "pages"),
        (queries.embedding_duplicates, "embeddings"),
        (queries.simhash_duplicates, "documents"),
        (queries.document_outliers, "documents"),
        (queries.benchmark_like_draw, "documents"),
        (queries.document_secrets, "documents"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, dirty_dir, query, name):
    input_table = pq.read_table(f"{dirty_dir}/{name}.parquet").sort_by(TABLE_KEYS[name])
    output_table = query(spark, dirty_dir).toArrow().sort_by(TABLE_KEYS[name])
    assert (
        output_table[TABLE_KEYS[name]].to_pylist()
        == input_table[TABLE_KEYS[name]].to_pylist()
    )


def test_packing_preserves_all_rows_and_tokens(spark, dirty_dir):
    segments = queries.packed_documents(spark, dirty_dir).collect()
    first_segments = [segment for segment in segments if segment.start == 0]
    assert (
        len(first_segments)
        == pq.read_metadata(f"{dirty_dir}/documents.parquet").num_rows
    )
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in first_segments
    )


def test_pipeline_packs_each_retained_id_once(spark, dirty_dir):
    ids = [
        segment.doc_id
        for segment in corpus_pipeline.run(spark, dirty_dir).collect()
        if segment.start == 0
    ]
    assert ids and None not in ids and len(ids) == len(set(ids))


def test_only_complete_vectors_are_clustered(spark, dirty_dir):
    input_rows = pq.read_table(f"{dirty_dir}/embeddings.parquet").to_pylist()
    actual = Counter(
        row.vec_id for row in queries.embedding_clusters(spark, dirty_dir).collect()
    )
    assert actual == Counter(row["vec_id"] for row in input_rows if row["embedding"])


@pytest.mark.parametrize(
    "n_lines", [[], [4_000]], ids=["no documents", "one very long text"]
)
def test_pipeline_handles_empty_and_single_document_corpora(
    spark, small_dir, tmp_path, n_lines
):
    texts = [generate_prose(random.Random(12), count) for count in n_lines]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet").slice(0, 0),
        tmp_path / "labels.parquet",
    )
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [sum(segment.length for segment in segments)] * len(texts) == [
        s.doc_tokens for s in segments if s.start == 0
    ]
