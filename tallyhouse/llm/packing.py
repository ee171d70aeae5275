"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

``tokenize_and_chunk`` tokenizes documents and splits only those longer than a sequence. ``pack_chunks`` hash-partitions
the chunks into shards of bounded size and balances each shard's windows. ``assemble_sequences`` concatenates the ids.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    get_segment_ids,
    concat_ranges,
    get_run_offsets,
    split_words,
)
from tallyhouse.llm.tasks import map_batches, iter_text_batches, select_texts
from tallyhouse.sources.files import materialize
from tallyhouse.sources.workers import ship_package

# Token ids are stored as little-endian uint32, the layout that data loaders memory-map.
ID_TYPE = np.dtype("<u4")
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 2_000
_LETTER, _MARK = 1, 2
_BYTE_TO_CLASS = bytes(
    _LETTER * bytes([byte]).isalpha() + _MARK * (byte in b"!#$%&*,.:;?")
    for byte in range(256)
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids`` as
    bytes. A null or empty text yields one chunk containing only ``eos_id``. Duplicate rows yield duplicate chunks.

    ``by_word`` encodes each distinct word once, which is several times faster. It is only correct for tokenizers that
    drop whitespace and use no context across whitespace or between a letter and the punctuation that follows it.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = _get_encoder(tokenizer_json.value)
        for batch in iter_text_batches(batches):
            ids, offsets = (encoder.encode_by_word if by_word else encoder.encode)(
                batch["text"]
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = get_segment_ids(lengths_to_offsets(n_chunks))
            start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            chunk_tokens = binary_array(
                ids, lengths_to_offsets(length) * ID_TYPE.itemsize
            )
            yield batch["doc_id"].take(doc_idx), start, length, doc_tokens[
                doc_idx
            ], chunk_tokens

    return map_batches(
        select_texts(docs),
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 2_048
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Other columns pass through, unless they have one of those two names. Offsets are contiguous from 0. Sequence ids
    are unique but not consecutive. Ties in length are broken by id and start, so the result doesn't depend on how the
    input is partitioned. A task holds about ``shard_pieces`` chunks at a time.
    """
    ship_package(chunks.sparkSession)
    materialized = materialize(chunks.drop(*_PLACEMENT_COLUMNS), "pieces")
    n_shards = max(1, -(-materialized.count() // shard_pieces))
    schema = StructType(
        [*materialized.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = shard["length"].to_numpy()
        windows = assign_windows(lengths, capacity)
        order = np.argsort(windows, kind="stable")
        return (
            shard.drop_columns("sequence_id")
            .take(order)
            .append_column(
                "sequence_id", pa.array(windows[order] * n_shards + key[0].as_py())
            )
            .append_column(
                "offset",
                pa.array(_compute_window_offsets(windows[order], lengths[order])),
            )
        )

    # The shard id doubles as the id of the shard's first sequence.
    sharded = materialized.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(n_shards))
    )
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, its chunks' ``doc_ids`` and ``offsets``, and the ``ids`` as bytes.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, n_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack chunks by length and return each chunk's window index.

    Chunks are balanced across the fewest windows that could hold them, and overflowing windows swap chunks with
    windows that have free space. If a window still exceeds the capacity, its smallest chunks are evicted and
    balanced in the same way across as many new windows as needed.
    """
    if not ((lengths > 0) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    windows = np.cumsum(lengths == capacity) - 1
    pending = np.flatnonzero(lengths < capacity)
    n_windows = np.count_nonzero(lengths == capacity)
    while len(pending):
        sizes = lengths[pending]
        n_new_windows = max(
            -(-sizes.sum() // capacity), np.count_nonzero(2 * sizes > capacity)
        )
        assignments = _rebalance_windows(
            sizes, partition_by_differencing(sizes, n_new_windows), capacity
        )
        windows[pending] = n_windows + assignments
        order = np.lexsort((-sizes, assignments))
        overflows = (
            _compute_window_offsets(assignments[order], sizes[order]) + sizes[order]
            > capacity
        )
        pending = pending[order[overflows]]
        n_windows = n_windows + n_new_windows
    return windows


def partition_by_differencing(sizes: np.ndarray, count: int) -> np.ndarray:
    """Split sizes into ``count`` subsets with near-equal sums, and return each item's subset index.

    Every size starts as its own partition. The two partitions with the widest spread are merged, pairing the largest
    subset sum of one with the smallest of the other, until one remains. A partition is a heap of its non-empty subsets
    as (sum, members), so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-size, idx, size, [(size, [idx])]) for idx, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_sum, subsets), (_, _, other_max, others) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        if len(subsets) < len(others):
            subsets, others = others, subsets
        max_sum, n_empty = max(max_sum, other_max), count - len(subsets)
        smallest = [
            (0, []) if i < n_empty else heapq.heappop(subsets)
            for i in range(len(others))
        ]
        for (total, members), (other_total, other_members) in zip(
            smallest, sorted(others, reverse=True)
        ):
            heapq.heappush(subsets, (total + other_total, members + other_members))
            max_sum = max(max_sum, total + other_total)
        min_sum = subsets[0][0] if len(subsets) == count else 0
        heapq.heappush(partitions, (min_sum - max_sum, tiebreaker, max_sum, subsets))
    assignments = np.zeros(len(sizes), np.int64)
    for subset_idx, (_, members) in enumerate(partitions[0][3] if partitions else ()):
        assignments[members] = subset_idx
    return assignments


def _compute_window_offsets(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset within its window. Chunks must be sorted by window."""
    starts = lengths_to_offsets(lengths)[:-1]
    run_offsets = get_run_offsets(windows)
    return starts - np.repeat(starts[run_offsets[:-1]], np.diff(run_offsets))


def _rebalance_windows(
    sizes: np.ndarray, windows: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap chunks in overflowing windows for smaller ones in windows with free space, while that reduces overflow."""
    windows, slack = windows.copy(), capacity - np.bincount(windows, sizes).astype(
        np.int64
    )
    overflowing = np.flatnonzero(slack < 0).tolist()
    while overflowing:
        window = overflowing.pop()
        members = np.flatnonzero(windows == window)
        size_diff = sizes[members, None] - sizes
        other_slack = np.maximum(slack[windows], 0)
        gain = np.minimum(size_diff, -slack[window]) - np.maximum(
            size_diff - other_slack, 0
        )
        out_idx, in_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[out_idx, in_idx] > 0:
            pair = [window, windows[in_idx]]
            slack[pair] += size_diff[out_idx, in_idx], -size_diff[out_idx, in_idx]
            windows[in_idx], windows[members[out_idx]] = pair
            overflowing += [changed for changed in pair if slack[changed] < 0]
    return windows


class _Encoder:
    """Encodes texts as a flat array of token ids plus each text's offsets into it."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_before_punctuation(split_words(texts, lower=False))
        dict_array = words.values.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self.known.get, distinct), object, len(distinct))
        uncached = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            indices = uncached[start : start + _WORDS_PER_CALL]
            encoded[indices] = self._encode_words(distinct[indices])
        self.known.update(
            islice(
                zip(distinct[uncached], encoded[uncached]),
                _MAX_CACHED_WORDS - len(self.known),
            )
        )
        data, word_offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            np.frombuffer(data, ID_TYPE),
            word_offsets[words.bounds] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        encoding = self.tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return binary_array(np.array(encoding.ids, ID_TYPE), offsets).to_numpy(
            zero_copy_only=False
        )


def _split_before_punctuation(words: Words) -> Words:
    """Split between an ASCII letter and the punctuation after it, which leaves far fewer distinct words."""
    data, offsets = flatten_to_bytes(words.values)
    byte_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Words(
        binary_array(data, split_offsets),
        split_offsets.searchsorted(offsets[words.bounds]),
    )


@lru_cache(maxsize=1)
def _get_encoder(description: str) -> _Encoder:
    """Return the encoder for a tokenizer's JSON. Each worker reuses it, and its word cache, across tasks."""
    return _Encoder(description)
