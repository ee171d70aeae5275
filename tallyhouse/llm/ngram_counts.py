"""Compute the corpus-wide count of the n-gram at each position of each text, without exploding to one row per token.

Texts are stored in blocks of about a million tokens. Each block pre-aggregates its n-gram counts and sends one
compressed request to each n-gram key range. Each range sums its requests and responds with the totals in the
requested key order. As a result, an n-gram takes one entry per block regardless of its frequency, no task holds more
than one block or range, and no vocabulary is broadcast.

The numbers of blocks and ranges both grow with the corpus. To keep messages large and their number linear, each sender
addresses at most ``fan_out`` ranges. Beyond that, blocks send to relays for coarse ranges, which aggregate requests
from many blocks and forward them to finer ranges. Responses follow the same path in reverse.

Words are keyed by 64-bit hashes and longer n-grams by hashes of ``NGRAM_KEY_BITS`` bits. With a billion distinct
n-grams, about one in seventy million collides with another and therefore shares its count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    get_segment_ids,
    split_words,
    count_values,
)
from tallyhouse.llm.tasks import to_pyarrow_schema, map_batches, iter_text_batches
from tallyhouse.session import changed_settings
from tallyhouse.sources.files import materialize

NGRAM_KEY_BITS = 56
_GROUPS_PER_TASK = 6
# Keys of the start- and end-of-text tokens. Words never contain whitespace, so the leading space keeps these distinct.
_START = np.uint64(xxh3_64_intdigest(b" start"))
_END = np.uint64(xxh3_64_intdigest(b" end"))
_BLOCK_SCHEMA = """tuning boolean, train_texts long, train_tokens long, n_tokens long,
    doc_ids array<long>, training array<boolean>, lengths array<long>, words binary, tokens binary"""
_REQUEST_SCHEMA = (
    "sender long, tuning boolean, order int, key_range long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "sender long, tuning boolean, order int, key_range long, totals binary, distinct_keys long"


@dataclass(frozen=True)
class Block:
    """A batch of texts stored as a flat array of token keys, including each text's end token."""

    doc_ids: pa.Array
    training: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, blocks: pa.Table | pa.RecordBatch, row_idx: int) -> "Block":
        doc_ids, training, lengths = (
            blocks[name][row_idx].values for name in ("doc_ids", "training", "lengths")
        )
        tokens = _decompress_uints(blocks["words"][row_idx])[
            _decompress_uints(blocks["tokens"][row_idx])
        ]
        return cls(
            doc_ids,
            training.to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths.to_numpy()),
            tokens,
        )

    def ngram_keys(self, max_order: int) -> Iterator[np.ndarray]:
        """For each order from 1, yield the keys of the n-grams ending at each token, padding with start tokens."""
        keys = self.tokens
        yield keys
        for _ in range(1, max_order):
            contexts = np.roll(keys, 1)
            contexts[self.bounds[:-1]] = _START
            keys = _splitmix64(_splitmix64(contexts) + self.tokens)
            yield keys >> (64 - NGRAM_KEY_BITS)


# One pair per order, starting at 1: each token's index into the block's distinct n-grams, and those n-grams' counts.
BlockCounts = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks, their count responses, and the numbers of training texts, tokens and distinct tokens."""

    blocks: DataFrame
    n_blocks: int
    answers: DataFrame
    order: int
    texts: int
    tokens: int
    types: int

    def map_blocks(
        self,
        func: Callable[[Block, BlockCounts], Sequence],
        schema_ddl: str,
        tuning_only: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts, returning a DataFrame with the schema ``schema_ddl``."""
        schema = to_pyarrow_schema(schema_ddl)
        max_order = self.order

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block.read(block_table, 0), []
            for order, keys in enumerate(block.ngram_keys(max_order), 1):
                inverse = np.unique(keys, return_inverse=True)[1].astype(np.int32)
                counts.append(
                    (
                        inverse,
                        _concat_totals(
                            responses.filter(pc.equal(responses["order"], order))
                        ),
                    )
                )
            return pa.table(list(func(block, counts)), schema=schema)

        filtered_dfs = [
            df.where(F.col("tuning") | F.lit(not tuning_only))
            for df in (self.blocks, self.answers)
        ]
        blocks, responses = (
            _repartition_and_group(df, self.n_blocks, "sender") for df in filtered_dfs
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema_ddl)


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int, keys_per_range: int, fan_out: int
) -> CountedCorpus:
    """Count n-grams in the ``texts`` flagged ``training``. Texts flagged ``tuning`` are stored in separate blocks."""
    spark = texts.sparkSession
    blocks = map_batches(
        texts, lambda batches: _build_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(
        blocks.withColumn("sender", F.monotonically_increasing_id()), "token-blocks"
    )
    sizes = blocks.agg(
        F.count("*"), *map(F.sum, ("train_texts", "train_tokens", "n_tokens"))
    ).first()
    n_blocks, train_texts, train_tokens, n_tokens = (size or 0 for size in sizes)

    levels = plan_range_levels(
        max(-(-n_tokens // keys_per_range), spark.sparkContext.defaultParallelism),
        fan_out,
    )
    requests = map_batches(
        blocks,
        lambda batches: _build_requests(batches, order, levels[0]),
        _REQUEST_SCHEMA,
    )
    # Clean up request shuffle files: they dominate executor disk usage and are not read again once resolved.
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        responses = materialize(
            _resolve_requests(requests, levels, order), "ngram-counts"
        )
    (vocab_size,) = (
        responses.where(F.col("order") == 1).agg(F.sum("distinct_keys")).first()
    )
    return CountedCorpus(
        blocks, n_blocks, responses, order, train_texts, train_tokens, vocab_size or 0
    )


def plan_range_levels(n_ranges: int, fan_out: int) -> list[int]:
    """Return the number of ranges per level, growing by a factor of at most ``fan_out`` up to ``n_ranges``."""
    if fan_out < 2:
        raise ValueError("a sender must be able to address at least two ranges")
    return (
        [*plan_range_levels(-(-n_ranges // fan_out), fan_out), n_ranges]
        if n_ranges > fan_out
        else [n_ranges]
    )


def _resolve_requests(
    questions: DataFrame, levels: Sequence[int], max_order: int
) -> DataFrame:
    """Return responses to the requests addressed to the first level. Each group is about the size of a final range."""
    n_groups = levels[-1] * max_order
    if len(levels) == 1:
        return _repartition_and_group(
            questions, n_groups, "order", "key_range"
        ).applyInArrow(_build_responses, _RESPONSE_SCHEMA)
    schema = to_pyarrow_schema(_REQUEST_SCHEMA)
    relays_per_range = -(-levels[-1] // levels[0])

    def relay_requests(requests: pa.Table) -> pa.Table:
        summed = _Summed.of(requests)
        messages = _split_requests_by_range(
            requests["relay"][0],
            False,
            requests["order"][0].as_py(),
            summed.keys,
            summed.counts,
            levels[1],
        )
        return pa.table(list(messages), schema=schema)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _Summed.of(requests).replies(
            _concat_totals(responses), pc.sum(responses["distinct_keys"]).as_py()
        )

    relay_id = F.col("key_range") * relays_per_range + F.pmod(
        F.xxhash64("sender"), F.lit(relays_per_range)
    )
    relay_groups = _repartition_and_group(
        materialize(questions.withColumn("relay", relay_id), "ngram-relays"),
        n_groups,
        "order",
        "relay",
    )
    responses = _resolve_requests(
        relay_groups.applyInArrow(relay_requests, _REQUEST_SCHEMA),
        levels[1:],
        max_order,
    )
    return relay_groups.cogroup(
        _repartition_and_group(responses, n_groups, "order", "sender")
    ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, scaling the partition count with ``n_groups``."""
    n_partitions = max(
        n_groups // _GROUPS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Sequence]:
    for batch in iter_text_batches(batches, block_bytes):
        for tuning in batch["tuning"].unique().to_pylist():
            docs = batch.filter(pc.equal(batch["tuning"], tuning))
            words = split_words(docs["text"])
            encoded = words.values.dictionary_encode()
            keys = np.fromiter(
                map(
                    xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
                ),
                np.uint64,
            )
            tokens = np.insert(encoded.indices.to_numpy(), words.bounds[1:], len(keys))
            lengths, training = np.diff(words.bounds) + 1, docs["training"].to_numpy(
                zero_copy_only=False
            )
            block_metadata = (
                [tuning],
                [training.sum()],
                [lengths[training].sum()],
                [len(tokens)],
            )
            doc_metadata = (
                list_array(values, [0, len(docs)])
                for values in (docs["doc_id"], training, lengths)
            )
            yield *block_metadata, *doc_metadata, [
                _compress_uints(np.append(keys, _END))
            ], [_compress_uints(tokens)]


def _build_requests(
    batches: Iterator[pa.RecordBatch], max_order: int, n_ranges: int
) -> Iterator[Sequence]:
    """Yield requests with each block's distinct keys (sorted and delta-encoded) and their counts in its training texts."""
    for batch in batches:
        for row_idx in range(len(batch)):
            block = Block.read(batch, row_idx)
            is_held_out = ~block.training[get_segment_ids(block.bounds)]
            for order, keys in enumerate(block.ngram_keys(max_order), 1):
                (distinct_keys, counts), (held_out_keys, held_out_counts) = (
                    count_values(keys),
                    count_values(keys[is_held_out]),
                )
                counts[distinct_keys.searchsorted(held_out_keys)] -= held_out_counts
                yield _split_requests_by_range(
                    batch["sender"][row_idx],
                    batch["tuning"][row_idx],
                    order,
                    distinct_keys,
                    counts,
                    n_ranges,
                )


def _split_requests_by_range(
    sender: pa.Scalar,
    tuning: pa.Scalar | bool,
    order: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_ranges: int,
) -> Sequence:
    """Partition the sorted keys by range and return one request per non-empty range."""
    half_width = -(-(2 ** (63 if order == 1 else NGRAM_KEY_BITS - 1)) // n_ranges)
    key_ranges, sizes = count_values((keys >> 1) // np.uint64(half_width))
    parts = [slice(start, end) for start, end in pairwise(lengths_to_offsets(sizes))]
    return (
        pa.repeat(sender, len(parts)),
        pa.repeat(tuning, len(parts)),
        np.full(len(parts), order, np.int32),
        key_ranges.astype(np.int64),
        [_compress_uints(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
        [_compress_uints(counts[part]) for part in parts],
    )


@dataclass(frozen=True)
class _Summed:
    """Aggregated requests: distinct ``keys``, their summed ``counts``, and each request's key indices (``numbers``)."""

    addresses: pa.Table
    keys: np.ndarray
    counts: np.ndarray
    numbers: list[np.ndarray]

    @classmethod
    def of(cls, questions: pa.Table) -> "_Summed":
        request_keys = [
            np.cumsum(_decompress_uints(part)) for part in questions["keys"]
        ]
        keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
        counts = np.bincount(
            inverse,
            np.concatenate([_decompress_uints(part) for part in questions["counts"]]),
        )
        indices_by_request = np.split(
            inverse,
            np.cumsum([len(part) for part in request_keys[:-1]], dtype=np.int64),
        )
        addresses = questions.select(["sender", "tuning", "order", "key_range"])
        return cls(addresses, keys, counts.astype(np.int64), indices_by_request)

    def replies(self, totals: np.ndarray, n_distinct_keys: int) -> pa.Table:
        """Build one response per request with its totals. Only the first carries the distinct key count."""
        responses = self.addresses.append_column(
            "totals", pa.array([_compress_uints(totals[idx]) for idx in self.numbers])
        )
        return responses.append_column(
            "distinct_keys",
            pa.array([n_distinct_keys] + [0] * (len(responses) - 1), pa.int64()),
        )


def _build_responses(questions: pa.Table) -> pa.Table:
    summed = _Summed.of(questions)
    return summed.replies(summed.counts, np.count_nonzero(summed.counts))


def _concat_totals(responses: pa.Table) -> np.ndarray:
    """Concatenate the totals for all keys requested by a sender, in key order."""
    return np.concatenate(
        [_decompress_uints(part) for part in responses.sort_by("key_range")["totals"]]
    ).view(np.int64)


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def _compress_uints(values: np.ndarray) -> bytes:
    """Encode unsigned integers as a byte-width header plus zstd-compressed byte planes, least significant first."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_uints(compressed: pa.BinaryScalar) -> np.ndarray:
    data = compressed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        value_bytes[:, byte_idx] = plane
    return value_bytes.view("<u8").ravel()
