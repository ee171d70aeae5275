import heapq
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_chunk,
    partition_by_differencing,
    assign_windows,
    pack_chunks,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def reference_partition_sums(sizes: list[int], count: int) -> list[int]:
    heap = [(-size, [0] * (count - 1) + [size]) for size in sizes]
    heapq.heapify(heap)
    while len(heap) > 1:
        merged = sorted(
            a + b
            for a, b in zip(heapq.heappop(heap)[1], reversed(heapq.heappop(heap)[1]))
        )
        heapq.heappush(heap, (merged[0] - merged[-1], merged))
    return heap[0][1]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 70])
def test_partition_sums_match_reference_karmarkar_karp(count):
    sizes = np.random.default_rng(count).integers(1, 10**9, 60)
    assert sorted(
        np.bincount(partition_by_differencing(sizes, count), sizes, count)
    ) == reference_partition_sums(sizes.tolist(), count)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_windows_are_non_empty_and_within_capacity(lengths):
    sums = np.bincount(assign_windows(np.array(lengths, np.int64), 20), lengths)
    assert ((sums > 0) & (sums <= 20)).all()


def test_adds_windows_when_minimum_count_overflows():
    assert len(set(assign_windows(np.full(30, 4), 10))) == 15


def test_padding_is_under_one_percent():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 2_000).astype(np.int64) % 4_096 + 1
    )
    assert lengths.sum() / (4_096 * len(set(assign_windows(lengths, 4_096)))) > 0.99


def test_oversized_chunk_raises():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        assign_windows(np.array([11]), 10)


@pytest.mark.parametrize("by_word", [False, True])
def test_concatenated_chunk_ids_match_tokenizers_library(
    odd_docs, tokenizer_path, by_word
):
    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for chunk in sorted(
        tokenize_and_chunk(odd_docs, tokenizer_path, 100, 2, by_word).collect()
    ):
        assert chunk.start == len(ids_by_doc[chunk.doc_id]) < chunk.doc_tokens
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in EDGE_CASE_TEXTS
    ]


def test_sequences_contain_each_chunk_once_and_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_path
):
    texts = [
        None,
        None,
        "same row",
        "same row",
        *("word " * count for count in range(70)),
    ]
    docs = documents(spark, texts, [None, 0, 1, 1, *range(2, 72)])
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, tokenizer_path, 24, 2), 24, shard_pieces=40
    )
    assembled = assemble_sequences(packed_df, 24, 7).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in assembled}
    ids_by_sequence = defaultdict(list)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == len(ids_by_sequence[chunk.sequence_id])
        ids_by_sequence[chunk.sequence_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    assert sum(map(len, ids_by_sequence.values())) == 2 + 6 + sum(range(1, 71))
    for sequence_id, ids in ids_by_sequence.items():
        assert sequences[sequence_id].tolist() == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 24 - len(ids)
        )


def test_empty_input_returns_no_chunks(no_docs, tokenizer_path):
    assert (
        pack_chunks(tokenize_and_chunk(no_docs, tokenizer_path, 8, 2), 8).collect()
        == []
    )
