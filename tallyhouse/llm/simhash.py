"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidates with no false negatives.

Fingerprints are deduplicated, then grouped by fuzzy blocking key. Tasks verify the Hamming distance within each block
and emit only enough edges to preserve the connected components. Hot keys are split repeatedly, while that helps, by the
pigeonhole principle: if the unfixed bits are divided into five groups, two linked fingerprints must agree on one.
Keys that are still too large are salted into parts, and each pair of parts is compared in its own tile.
"""

from collections.abc import Iterator, Sequence
from itertools import count, product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    get_segment_ids,
    concat_ranges,
    split_words,
)
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tallyhouse.llm.golay import MAX_DISTANCE, fuzzy_keys
from tallyhouse.llm.tasks import map_batches, map_texts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

_SEED = 42
_SHINGLES_PER_CALL = 2**16
_PIGEONHOLE_GROUPS = MAX_DISTANCE + 1
# After this many splits, only fingerprints that agree on most bits still share a key.
_MAX_SPLITS = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float32)


def fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint`` as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than half of the shingles'
    XXH64 hashes, including duplicates. Texts under ``shingle_size`` words form one shingle; null or blank texts get 0.
    """
    return map_texts(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_size)],
        "fingerprint long",
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest connected id) for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Rows with the same id count as one
    document. A row with a null id creates no links; it gets the component of an identical fingerprint, or null.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_size), "fingerprints"),
        max_distance,
        part_rows,
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, part_rows: int = 1_024
) -> DataFrame:
    """Group precomputed fingerprints as in ``group_by_simhash``. Each tile has at most about ``2 * part_rows`` rows."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    nodes = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .dropna(),
        "distinct-prints",
    )
    tiles = build_candidate_tiles(
        map_batches(nodes, _add_blocking_keys, "key int, fingerprint long, node long"),
        part_rows,
    )
    sorted_tiles = tiles.repartition("key", "tile").sortWithinPartitions("key", "tile")
    edges = map_batches(
        sorted_tiles,
        lambda batches: contract_edges(_find_verified_links(batches, max_distance)),
        EDGE_SCHEMA,
    )
    labeled_nodes = lookup(nodes, connected_components(edges), ["node"])
    components = labeled_nodes.select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return lookup(
        fingerprints_df.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by text. Rows with a null id are dropped."""
    groups = group_by_simhash(docs, shingle_size, max_distance)
    representatives = (
        groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count()
    )
    representatives = materialize(representatives, "first-of-group")
    unique_ids, duplicate_ids = (
        representatives.where(condition).select("doc_id")
        for condition in (F.col("count") == 1, F.col("count") > 1)
    )
    # The id set grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    unique_docs = docs.join(unique_ids.hint("shuffle_hash"), "doc_id", "left_semi").to(
        docs.schema
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    sort_key = F.struct(
        F.col("text").alias("rank"), F.to_json(F.struct("*")).alias("tie")
    )
    by_id = docs.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    deduplicated = by_id.agg(F.min_by(F.struct("*"), sort_key).alias("row"))
    return unique_docs.union(deduplicated.select("row.*").to(docs.schema.toNullable()))


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    text_ids = get_segment_ids(lengths_to_offsets(n_shingles))
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(starts), _SHINGLES_PER_CALL):
        chunk_text_ids = text_ids[offset : offset + _SHINGLES_PER_CALL]
        chunk_starts = starts[offset : offset + _SHINGLES_PER_CALL]
        sizes = np.minimum(n_words[chunk_text_ids], shingle_size)
        shingles = pc.binary_join(
            list_array(
                words.values.take(concat_ranges(chunk_starts, sizes)),
                lengths_to_offsets(sizes),
            ),
            b" ",
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
            ),
            "<u8",
        )
        bin_offsets = (chunk_text_ids - chunk_text_ids[0]) * 256
        chunk_bit_counts = bit_counts[chunk_text_ids[0] : chunk_text_ids[-1] + 1]
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(chunk_bit_counts)
            ).reshape(-1, 256)
            chunk_bit_counts[:, byte_idx] += (
                histogram.astype(np.float32) @ _BYTE_TO_BITS
            )
    return np.packbits(
        2 * bit_counts.reshape(-1, 64) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def _add_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        row_indices, keys = fuzzy_keys(batch["fingerprint"].to_numpy().view(np.uint64))
        yield keys, batch["fingerprint"].take(row_indices), batch["node"].take(
            row_indices
        )


def build_candidate_tiles(keyed_df: DataFrame, part_rows: int) -> DataFrame:
    """Assign rows to bounded (``key``, ``tile``) groups so that every linkable pair under a key shares a group.

    Splitting replicates a row five times and tiling once per other part, so only keys with over six parts are split.
    """
    keyed_df = keyed_df.withColumns(
        {"key": F.col("key").cast("long"), "holes": F.lit(0)}
    )
    finalized_dfs = []
    for depth in count():
        hot_keys = (
            keyed_df.groupBy("key")
            .agg(F.ceil(F.count("*") / part_rows).alias("parts"))
            .where(F.col("parts") > 2)
        )
        hot_keys = materialize(hot_keys, "crowded-keys")
        needs_split = F.expr(f"nvl(parts, 0) > {_PIGEONHOLE_GROUPS + 1}")
        with_parts = lookup(keyed_df, hot_keys, ["key"])
        if depth == _MAX_SPLITS or hot_keys.where(needs_split).isEmpty():
            break
        finalized_dfs.append(with_parts.where(~needs_split))
        keyed_df = _refine_blocking_keys(
            materialize(with_parts.where(needs_split), "split-keys"), depth
        )
    tile_ids_sql = """transform(
        array_remove(sequence(0L, parts - 1), part), other -> least(part, other) * parts + greatest(part, other))"""
    with_parts = union_all([*finalized_dfs, with_parts]).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    return with_parts.select(
        "key",
        "fingerprint",
        "node",
        F.explode_outer(F.expr(tile_ids_sql)).alias("tile"),
    ).fillna(0, "tile")


def _refine_blocking_keys(keyed_df: DataFrame, depth: int) -> DataFrame:
    """Emit a refined key per group of unfixed bits. ``holes`` encodes in base 5 the groups fixed by earlier splits."""
    masks = []
    for path in product(range(_PIGEONHOLE_GROUPS), repeat=depth + 1):
        unfixed_bits = list(range(64))
        for group_idx in path:
            fixed_bits = unfixed_bits[group_idx::_PIGEONHOLE_GROUPS]
            del unfixed_bits[group_idx::_PIGEONHOLE_GROUPS]
        masks.append(sum(1 << bit for bit in fixed_bits))
    mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("holes")]
    mask_offset = F.col("holes") * _PIGEONHOLE_GROUPS
    exploded = keyed_df.withColumn(
        "holes",
        F.explode(F.sequence(mask_offset, mask_offset + _PIGEONHOLE_GROUPS - 1)),
    )
    refined_key = F.xxhash64(
        "key", "holes", F.col("fingerprint").bitwiseAND(mask)
    ).alias("key")
    return exploded.select(refined_key, "fingerprint", "node", "holes")


def _find_verified_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs within ``max_distance``, comparing each row with earlier rows in its tile one lag at a time."""
    carryover = np.zeros((4, 0), np.int64)
    for batch in batches:
        new_rows = np.array(
            [batch[name].to_numpy() for name in ("key", "tile", "fingerprint", "node")]
        )
        key, tile, bits, node = rows = np.hstack([carryover, new_rows])
        is_tile_start = np.append(True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1]))
        tile_start = np.maximum.accumulate(np.arange(len(key)) * is_tile_start)
        new_indices = np.arange(carryover.shape[1], len(key))
        new_indices = new_indices[
            np.argsort(new_indices - tile_start[new_indices], kind="stable")
        ]
        n_preceding = new_indices - tile_start[new_indices]
        new_bits = bits[new_indices]
        for lag in count(1):
            if (n_done := n_preceding.searchsorted(lag)) == len(new_indices):
                break
            distances = np.bitwise_count(
                (new_bits[n_done:] ^ bits[new_indices[n_done:] - lag]).view(np.uint64)
            )
            match_indices = new_indices[n_done:][distances <= max_distance]
            yield node[match_indices], node[match_indices - lag]
        carryover = rows[:, tile_start[-1] :]
