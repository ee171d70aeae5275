"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Each task pre-tokenizes a batch of texts into words and encodes each distinct word once. The symbols of all words are
stored in one flat array. Each pass merges the lowest-ranked pair of every word, then looks up only the newly created
pairs by binary search over the sorted pair keys. Words are first split wherever no merge can join adjacent bytes, so
a very long word is not rescanned for every merge rank. No shuffle is required.
"""

import json
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    gather_lists,
    list_array,
    get_segment_ids,
    get_run_offsets,
)
from tallyhouse.llm.tasks import map_texts
from tallyhouse.sources.workers import ship_package

_BATCH_BYTES = 4 * 2**20
_DECODE_BATCH_IDS = 2**20
_NO_MERGE = np.iinfo(np.int32).max
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in vocabulary files. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, without truncating or adding special tokens.

    Null and empty texts yield no ids. Special token strings in a text are encoded as those tokens. Duplicate rows are
    preserved.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_texts(
        docs,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        "ids array<int>",
        _BATCH_BYTES,
    )


def decode(df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode ``ids`` into the ``text`` column, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return df.withColumn("text", _decode_utf8(decode_ids("ids")))


def round_trip(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, which needs half as many Python workers."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, pa.BinaryArray]:
        ids = broadcast_vocab.value.encode(texts)
        return ids, broadcast_vocab.value.decode(ids)

    df = map_texts(docs, encode_and_decode, "ids array<int>, text binary", _BATCH_BYTES)
    return df.withColumn("text", _decode_utf8(F.col("text")))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    ``spellings`` maps token ids to bytes, and ``byte_ids`` maps single bytes to token ids. Merges are stored as sorted
    ``pair_keys``, their ``pair_ranks``, and the resulting ``merged_ids`` indexed by rank. ``joinable[a, b]`` is true
    if any merge has a left token ending in byte ``a`` and a right token starting with byte ``b``.
    """

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizers JSON file. Raise ``ValueError`` unless it defines plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token_id not in id_to_bytes
        }

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
            .reshape(-1, 3)
            .T
        )
        ranks = np.arange(len(pairs))
        id_to_rank = np.full(max(id_to_bytes) + 1, -1)
        id_to_rank[merged] = ranks
        if (np.maximum(id_to_rank[left], id_to_rank[right]) >= ranks).any():
            raise ValueError(
                "a merge ranks before one that makes its parts, so equal pairs can't merge together"
            )
        keys = _pair_key(left, right)
        joinable = np.zeros((256, 256), bool)
        joinable[
            [char_to_byte[a[-1]] for a, _ in pairs],
            [char_to_byte[b[0]] for _, b in pairs],
        ] = True
        order = np.argsort(keys)
        return cls(
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ]
            ),
            byte_ids=np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=merged.copy(),
            joinable=joinable,
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _find_word_offsets(
            data, text_offsets, self._special_spans(data, text_offsets)
        )
        words = binary_array(data, word_offsets).dictionary_encode()
        return gather_lists(
            self._encode_words(words.dictionary),
            words.indices,
            word_offsets.searchsorted(text_offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten()
        unknown_id = len(self.spellings) - 1
        texts = [pa.array([], pa.binary())]
        for start, end in pairwise(get_run_offsets(offsets[:-1] // _DECODE_BATCH_IDS)):
            batch_ids = (
                flat_ids[offsets[start] : offsets[end]].fill_null(unknown_id).to_numpy()
            )
            valid_ids = np.where(
                (batch_ids >= 0) & (batch_ids < unknown_id), batch_ids, unknown_id
            )
            data, token_offsets = flatten_to_bytes(self.spellings.take(valid_ids))
            texts.append(
                binary_array(
                    data, token_offsets[offsets[start : end + 1] - offsets[start]]
                )
            )
        return pa.concat_arrays(texts)

    def _special_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, end in pairwise(text_offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        codes = np.frombuffer(data, np.uint8)
        keep_mask = np.ones(len(data), bool)
        is_segment_start = np.ones(len(data), bool)
        is_segment_start[1:] = ~self.joinable[codes[:-1], codes[1:]]
        is_segment_start[offsets[:-1]] = True
        symbols = self.byte_ids[codes]
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32) - 1
        is_special = pc.is_in(words, pa.array(list(self.special_ids), pa.binary()))
        for word_id in pc.indices_nonzero(is_special).to_pylist():
            symbols[offsets[word_id]] = self.special_ids[words[word_id].as_py()]
            keep_mask[offsets[word_id] + 1 : offsets[word_id + 1]] = False
        symbols, segment_ids = self._merge(symbols[keep_mask], segment_ids[keep_mask])
        return list_array(
            symbols,
            get_run_offsets(get_segment_ids(offsets)[is_segment_start][segment_ids]),
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no mergeable pairs remain. Each pass removes finished words from the working arrays."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            offsets = get_run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            finished.append((symbols[finished_indices], word_ids[finished_indices]))
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            word_ids = word_ids[active_indices]
            ranks = ranks[active_indices]
            new_symbol_indices = active_indices.searchsorted(merge_indices)
            stale_indices = np.concatenate(
                [new_symbol_indices, new_symbol_indices[new_symbol_indices > 0] - 1]
            )
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        pairs = pa.array(
            _pair_key(symbols[indices], symbols[next_indices])
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        slots = self.pair_keys.searchsorted(keys)
        ranks = np.where(
            self.pair_keys[slots] == keys, self.pair_ranks[slots], _NO_MERGE
        )[pairs.indices.to_numpy()]
        ranks[
            (next_indices == indices) | (word_ids[next_indices] != word_ids[indices])
        ] = _NO_MERGE
        return ranks


def _decode_utf8(raw_bytes: Column) -> Column:
    return F.make_valid_utf8(raw_bytes.cast("string"))


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the leftmost."""
    indices = np.arange(len(pair_starts))
    run_offsets = get_run_offsets(pair_starts - indices)
    return pair_starts[
        (indices - np.repeat(run_offsets[:-1], np.diff(run_offsets))) & 1 == 0
    ]


def _find_word_offsets(
    data: bytes, text_offsets: np.ndarray, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the word offsets from byte-level pre-tokenization.

    A word is a contraction, a special token, or a run of one character class with at most one leading space.
    """
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    special_char_spans = char_offsets.searchsorted(
        np.array(special_spans, np.int64).reshape(-1, 2)
    )
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[char_offsets.searchsorted(text_offsets)] = is_hard_boundary[
        special_char_spans
    ] = True

    unique_points = pc.unique(pa.array(code_points)).to_pylist()
    class_lookup = np.zeros(max(unique_points, default=0) + 1, np.uint8)
    class_lookup[unique_points] = [_character_class(point) for point in unique_points]
    classes = class_lookup[code_points]
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, char in enumerate(suffix, 1):
            candidates = candidates[~is_hard_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(char)]
        is_boundary[candidates + 1] = False
        is_boundary[candidates + 1 + len(suffix)] = True
    for start, end in special_char_spans:
        is_boundary[start + 1 : end] = False
    return char_offsets[is_boundary]


@cache
def _character_class(point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    return next(
        (
            char_class
            for char_class, splitter in _build_class_splitters()
            if not splitter.pre_tokenize_str(chr(point))
        ),
        _OTHER,
    )


@cache
def _build_class_splitters() -> list[tuple[int, Split]]:
    patterns = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
    return [
        (char_class, Split(Regex(pattern), "removed"))
        for char_class, pattern in patterns.items()
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space, affixes or dropout is supported"
        )
