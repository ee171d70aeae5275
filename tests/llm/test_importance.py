import hashlib
import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bit_planes import SignedPlanes
from tallyhouse.llm.importance import (
    IMPORTANCE_SAMPLING_SQL,
    SamplingSettings,
    FeatureSettings,
    sample_top_k,
    sample_by_importance,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_prose,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def gumbel_noise(doc_id: int) -> int:
    id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))


def reference_sample(
    rows: list[tuple],
    target_texts: list,
    features: FeatureSettings,
    sampling: SamplingSettings,
) -> Counter:
    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_tokenize(text, WORD_PATTERN)
        lengths = range(1, features.longest + 1)
        ngrams = [
            " ".join(words[start : start + n])
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([text for _, text in rows], target_texts)
    )
    totals = (
        source_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        scored.append(
            [
                doc_id,
                len(reference_tokenize(text, WORD_PATTERN)),
                len(hash_ngrams(text)),
                weight,
                score,
                None,
            ]
        )
    eligible = [
        row for row in scored if row[0] is not None and row[1] >= sampling.min_words
    ]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * sampling.percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, scored))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 63, 64, 65, 10_000]),
    st.sampled_from([0, 1, 8, 40_000]),
)
def test_bit_plane_dot_product_is_exact(seed, width, max_weight):
    rng = np.random.default_rng(seed)
    weights = rng.integers(-max_weight, max_weight, width, endpoint=True)
    counts = rng.integers(0, 2 ** rng.integers(1, 24, (250, 1)), (250, width)) * (
        rng.random((250, width)) < 0.05
    )
    rows, columns = np.nonzero(counts)
    assert (
        SignedPlanes.of(weights).dot(rows, columns, counts[rows, columns], 250)
        == counts @ weights
    ).all()


@pytest.mark.parametrize(
    "features", [FeatureSettings(), FeatureSettings(longest=3, buckets=97)]
)
def test_sample_matches_reference_on_edge_case_rows(spark, features):
    rng = random.Random(31)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 3)) for _ in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (20, texts[20]),
        (20, texts[21]),
        (-7, texts[22]),
    ]
    target_texts = [None, "", *(generate_prose(rng) for _ in range(3))]
    sampling = SamplingSettings(percent=60)
    docs_df = documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        rank=["x"] * len(rows),
    )
    actual_df = sample_by_importance(
        docs_df, documents(spark, target_texts).select("text"), features, sampling
    )
    assert Counter(map(tuple, actual_df.collect())) == reference_sample(
        rows, target_texts, features, sampling
    )


def test_breaks_score_ties_by_lowest_id_across_partitions(spark, shrink_tasks):
    shrink_tasks(10)
    tied_rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in range(109, 0, -1)]
    weighted_df = spark.createDataFrame(
        [*tied_rows, (0, 19, 10**9)], "doc_id long, n_words long, weight long"
    )
    sampled_rows = sample_top_k(weighted_df, SamplingSettings()).dropna().collect()
    assert sorted((row.rank, row.doc_id, row.score) for row in sampled_rows) == [
        (n, n, 0) for n in range(1, 11)
    ]


def test_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(32)

    def generate_text(topic: str) -> str:
        return " ".join(f"{topic}{rng.randrange(30)}" for _ in range(40))

    docs_df = documents(
        spark, [generate_text("law" if doc_id % 5 else "star") for doc_id in range(100)]
    )
    target_df = documents(spark, [generate_text("star") for _ in range(50)])
    sampled_df = resample(
        docs_df, target_df, FeatureSettings(buckets=500), SamplingSettings(percent=20)
    )
    assert sampled_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 100, 5))


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert sample_by_importance(no_docs, odd_docs).collect() == []
    expected = reference_sample(
        list(enumerate(EDGE_CASE_TEXTS)), [], FeatureSettings(), SamplingSettings()
    )
    assert (
        Counter(map(tuple, sample_by_importance(odd_docs, no_docs).collect()))
        == expected
    )
    rows_without_words = sample_by_importance(
        documents(spark, [None, "?!"]), no_docs, FeatureSettings(longest=2)
    ).collect()
    assert [(row.n_features, row.weight, row.rank) for row in rows_without_words] == [
        (0, 0, None)
    ] * 2


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError):
        FeatureSettings(buckets=2**30)


def test_query_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda word: zlib.crc32(word.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in "documents", "benchmark":
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir / name}.parquet'")
        expected = conn.sql(IMPORTANCE_SAMPLING_SQL).fetchall()
    actual_df = queries.benchmark_like_draw(spark, str(input_dir))
    assert {data_type for _, data_type in actual_df.dtypes} == {"bigint"}
    assert sorted(actual_df.collect()) == sorted(expected) and any(
        rank for *_, rank in expected
    )
