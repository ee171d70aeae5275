import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Vocabulary, decode, encode
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = st.sampled_from(
    [
        *" \n\t \x1c'stmd1²!é中a",
        "re",
        "ve",
        "ll",
        "  ",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS, max_size=12).map("".join) | st.text(max_size=8),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_file(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@settings(deadline=None, max_examples=300, database=None)
@given(texts=TEXTS)
def test_token_ids_match_tokenizers_library(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, string.ascii_letters, string.digits, "ACGT", "中文字éя"],
)
def test_long_word_encoding_matches_library(vocabulary, library, alphabet):
    word = "".join(random.Random(1).choices(alphabet, k=50_000))
    assert vocabulary.encode(pa.array([word])).to_pylist() == [library.encode(word).ids]


def test_edge_case_texts_round_trip_without_truncation(odd_docs, vocabulary, library):
    rows = sorted(decode(encode(odd_docs, vocabulary), vocabulary).collect())
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]
    assert [row.text for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decoding_truncated_characters_and_unknown_ids_matches_library(
    spark, vocabulary, library
):
    truncated_ids = [
        library.encode("中文😀").ids[part] for part in (slice(1, None), slice(None, -1))
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*truncated_ids, [64, None, -1, 99_999, 65], None]],
        "ids array<int>",
    )
    assert [row.text for row in decode(ids_df.coalesce(1), vocabulary).collect()] == [
        *map(library.decode, truncated_ids),
        "ab",
        "",
    ]


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert decode(encode(no_docs, vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.from_file(tokenizer_dir / "word_bpe_49k.json")
