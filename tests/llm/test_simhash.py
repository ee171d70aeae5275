import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.golay import fuzzy_keys
from tallyhouse.llm.simhash import (
    build_candidate_tiles,
    drop_near_duplicates,
    fingerprints,
    group_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    reference_tokenize,
    generate_prose,
)


def reference_simhash(text: str | None) -> int:
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "two words", "a tie needs five words"]
    actual = [
        row.fingerprint % 2**64
        for row in sorted(fingerprints(documents(spark, texts)).collect())
    ]
    assert actual == [reference_simhash(text) for text in texts]


def test_fingerprints_within_hamming_distance_four_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for distance in range(5)
        for bits in combinations(range(64), distance)
    ]
    for masks in np.array_split(np.array(patterns, np.uint64), 20):
        originals = np.random.default_rng(int(masks[0])).integers(
            0, 2**64, len(masks), np.uint64
        )
        rows_and_keys = map(fuzzy_keys, (originals, originals ^ masks))
        keys = np.sort(
            np.concatenate([rows << 32 | keys for rows, keys in rows_and_keys])
        )
        assert np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(masks)
        ).all()


def test_components_match_brute_force_when_skewed_keys_are_tiled(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(9)
    centres = [0, *(rng.getrandbits(64) for _ in range(60))]
    skewed_centres = [centres[0]] * 120 + centres * 3
    hashes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for centre in skewed_centres
    ]
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_hashes), ["doc_id", "fingerprint"]
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    actual = {
        row.doc_id: row.component_id
        for row in group_fingerprints(fingerprints_df, part_rows=8).collect()
    }
    assert actual == reference_connected_components(range(len(hashes)), edges)


def test_skewed_key_is_split_without_replicating_rows_to_every_tile(spark):
    rng = random.Random(11)
    originals = [rng.getrandbits(64) for _ in range(2_000)]
    hashes = [
        *originals,
        *(
            value ^ sum(1 << bit for bit in rng.sample(range(64), 4))
            for value in originals
        ),
    ]
    rows = [
        (7, value, node)
        for node, value in enumerate(
            np.array(hashes, np.uint64).view(np.int64).tolist()
        )
    ]
    tiles_by_node = defaultdict(set)
    for row in build_candidate_tiles(
        spark.createDataFrame(rows, ["key", "fingerprint", "node"]), part_rows=8
    ).collect():
        tiles_by_node[row.node].add((row.key, row.tile))
    assert all(
        tiles_by_node[node] & tiles_by_node[node + 2_000] for node in range(2_000)
    )
    tile_sizes = Counter(tile for tiles in tiles_by_node.values() for tile in tiles)
    assert tile_sizes.total() == 5 * len(hashes) and max(tile_sizes.values()) <= 16


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(10)
    long = generate_prose(rng, 200)
    short = generate_prose(rng)
    docs = documents(
        spark,
        [f"{long} edited", long, short, short, None, " ", "no id"],
        [5, 9, 2, 2, 7, 3, None],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        set(docs.where("doc_id IN (5, 2, 3)").collect())
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_unsupported_max_distance_raises(no_docs):
    with pytest.raises(ValueError, match="0 to 4"):
        group_fingerprints(fingerprints(no_docs), max_distance=5)
