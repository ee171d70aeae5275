"""Check production settings on the sample tables against reference implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.license_texts import BASE_PHRASES
from tests.llm.corpora import reference_connected_components, reference_tokenize
from tests.llm.test_licenses import WORD_PATTERN
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_digests(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    encoded = (
        (doc_id, tokenizer.encode(text).ids, text) for doc_id, text in texts.items()
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == sorted(expected)


def test_license_match_positions(spark, folder, texts):
    rows = queries.document_licenses(spark, folder).collect()
    for row in rows:
        words = reference_tokenize(texts[row.doc_id], WORD_PATTERN)
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if phrase.startswith(words[start])
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        positions = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *positions,
            ",".join(sorted(set(matches.values()))),
        )
    assert {row.labels for row in rows} == {
        "",
        "mit",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "all-rights-reserved",
    }


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    rows = queries.document_likelihood(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_model_accuracy_on_held_out_labels(spark, folder, labels):
    rows = [
        row
        for row in queries.document_quality(spark, folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id]["quality"] for row in rows]) > 0.95
    )


def test_held_out_labels_do_not_leak_into_quality_model(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    flipped = [
        row | {"quality": row["quality"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = [
        sorted(queries.document_quality(spark, folder).collect())
        for folder in (small_dir, str(tmp_path))
    ]
    assert flipped != rows and scores[0] == scores[1]


def test_toxicity_model_error_rates_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    test_df = spark.read.parquet(f"{folder}/labels.parquet").where(
        "crc32(string(doc_id)) % 5 = 2"
    )
    rows = (
        queries.document_toxicity(spark, folder)
        .join(test_df.selectExpr("doc_id", "toxic label"), "doc_id")
        .collect()
    )
    confusion = Counter((row.label, row.toxic) for row in rows)
    assert (
        confusion[1, False] < 0.15 * confusion[1, True]
        and confusion[0, True] < 0.05 * confusion[1, True]
    )
    assert all((row.kind is not None) == row.toxic for row in rows)
    assert all(
        max(row[f"p_kind_{i}"] for row in rows) > 0.5
        for i in range(1, queries.TOXICITY_CLUSTERS + 1)
    )


@pytest.mark.parametrize("log_odds, is_toxic", [(0.0, True), (-1e-9, False)])
def test_toxicity_threshold_is_inclusive(
    spark, small_dir, monkeypatch, log_odds, is_toxic
):
    cluster_models = [
        toxicity.CategoryClassifier(f"kind_{n}", 1, (f"word{n}",), np.zeros(1 + n))
        for n in (1, 2)
    ]
    final_model = toxicity.CategoryClassifier(
        "toxic", 1, (), np.array([log_odds - toxicity._PRIOR_LOG_ODDS, 0, 0, 0])
    )
    chain = toxicity.ClassifierChain(
        (*cluster_models, final_model), pa.array([], pa.int64())
    )
    monkeypatch.setattr(toxicity, "fit_chain", lambda *_, **__: chain)
    (row,) = (
        queries.document_toxicity(spark, small_dir)
        .select("score", "toxic", "kind")
        .distinct()
        .collect()
    )
    assert (row.score == queries.MIN_TOXICITY, row.toxic, row.kind == "word1") == (
        is_toxic,
    ) * 3


def test_archiving_pages_to_same_directory_twice_raises(spark, small_dir, tmp_path):
    queries.page_archive_round_trip(spark, small_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        queries.page_archive_round_trip(spark, small_dir, str(tmp_path))


def test_simhash_groups_match_brute_force(spark, folder, texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group)
        for doc_id, group in reference_connected_components(hashes, edges).items()
    ]
    assert sorted(queries.simhash_duplicates(spark, folder).collect()) == sorted(
        expected
    )


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, folder, labels
):
    rows = [
        row
        for row in queries.document_outliers(spark, folder).collect()
        if not row.base_failed
    ]
    confusion = Counter(
        (labels[row.doc_id]["quality"], row.kept)
        for row in rows
        if row.doc_id in labels
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, folder, texts, labels, tokenizer_dir
):
    chunks = corpus_pipeline.run(spark, folder).collect()
    packed_doc_ids = {chunk.doc_id for chunk in chunks}
    assert not [
        doc_id
        for doc_id in packed_doc_ids & labels.keys()
        if not labels[doc_id]["quality"]
    ]

    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    assert not [edge for edge in edges if packed_doc_ids.issuperset(edge)]
    groups = reference_connected_components(hashes, edges)
    expected_groups = {
        groups[i]
        for i, label in labels.items()
        if label["quality"] and len(texts[i].split()) >= 50
    }
    assert len(
        expected_groups - {groups[doc_id] for doc_id in packed_doc_ids}
    ) < 0.03 * len(expected_groups)

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(texts[doc_id]).ids, 2], "<u4")
        for doc_id in packed_doc_ids
    }
    assert all(
        c.ids_crc32 == zlib.crc32(token_ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert sum(map(len, token_ids.values())) > 0.99 * 4_096 * len(
        {chunk.sequence_id for chunk in chunks}
    )
