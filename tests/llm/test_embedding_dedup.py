from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embedding_dedup, recall_audit, shard_search
from tallyhouse.llm.embedding_dedup import GraphSettings, group_similar_embeddings
from tallyhouse.llm.proximity_graph import (
    edges_to_adjacency,
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
)
from tallyhouse.llm.vector_cells import (
    CellSettings,
    find_nearest_cells,
    assign_overlapping_cells,
)
from tests.llm.corpora import reference_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(
    n_clusters: int, cluster_size: int, noise: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return l2_normalize(
        np.repeat(rng.normal(size=(n_clusters, 24)), cluster_size, axis=0)
        + rng.normal(0, noise, (n_clusters * cluster_size, 24))
    )


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]), "extra")
        for vec_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)


def true_links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_robust_prune_drops_candidates_occluded_by_nearer_neighbour():
    points = np.array([0.0, 1.0, 1.5, -2.0])
    graph = robust_prune(
        (points[:, None] - points) ** 2, np.tile(np.arange(4), (4, 1)), 3
    )
    assert graph[0].tolist() == [1, 3, 0]


def test_range_search_from_single_medoid_has_high_recall():
    vectors = make_clustered_vectors(60, 5, 0.2, 11).astype(np.float32)
    graph = edges_to_adjacency(*build_graph(vectors @ vectors.T, 12), len(vectors))
    matches = range_search(
        vectors,
        graph,
        vectors,
        np.full((len(vectors), 1), find_medoids(vectors, 1)),
        0.9,
        8,
    )
    assert graph.shape[1] <= 14 and matches[vectors @ vectors.T >= 0.93].mean() > 0.95


def test_dense_cluster_link_counts_are_exact_across_shards(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(1, 200, 0.08, 12),
            make_clustered_vectors(100, 3, 0.1, 13),
            make_clustered_vectors(1, 40, 0, 14),
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    links = true_links(vectors, labels)
    groups = group_similar_embeddings(
        table(spark, vectors, labels), 0.93, GraphSettings(CellSettings(rows=32))
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    assert sorted(groups.rows.collect()) == [
        (vec_id, links[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert groups.recall.lowest == 1


@pytest.mark.parametrize("n_tight", [0, 300], ids=["without a core", "around a core"])
def test_sparse_cluster_link_counts_are_exact(spark, n_tight):
    core_vectors = make_clustered_vectors(1, 300, 0.05, 30)[:n_tight]
    vectors = np.vstack(
        [
            make_clustered_vectors(1, 150, 0.27, 30),
            core_vectors,
            core_vectors[:20],
            make_clustered_vectors(30, 2, 0.1, 31),
        ]
    )
    labels = np.zeros(len(vectors))
    links = true_links(vectors, labels)
    settings = GraphSettings(CellSettings(rows=32), audit_probes=50, min_recall=0)
    groups = group_similar_embeddings(table(spark, vectors, labels), 0.93, settings)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    assert sorted(groups.rows.collect()) == [
        (vec_id, links[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_dense_cluster_is_split_into_bounded_tiles_without_replication(spark):
    vectors_df = table(
        spark, make_clustered_vectors(1, 2_000, 0.05, 32), np.zeros(2_000)
    )
    nodes_df = vectors_df.selectExpr(
        "binary('') block", "vec_id node", "embedding vector", "1L copies"
    )
    tiles_df = embedding_dedup._build_tiles(
        embedding_dedup._build_search_graph(
            nodes_df, 0.93, GraphSettings(CellSettings(rows=50))
        )
    )
    sizes = [
        row["count"]
        for row in tiles_df.groupBy("cell", "low", "high").count().collect()
    ]
    assert (len(sizes), sum(sizes)) == (20, 2_000) and max(sizes) < 150


def test_audit_reports_true_recall_and_widens_search_until_target_is_met(spark):
    vectors = make_clustered_vectors(120, 5, 0.27, 15)
    labels = np.zeros(len(vectors))
    settings = GraphSettings(
        CellSettings(rows=24, overlap=1), audit_probes=0, min_recall=0.99
    )
    groups = group_similar_embeddings(table(spark, vectors, labels), 0.93, settings)
    link_counts = np.array([row.n_links for row in sorted(groups.rows.collect())])
    true_link_counts = true_links(vectors, labels).sum(axis=1)
    assert (link_counts <= true_link_counts).all()
    assert (
        0.99
        <= groups.recall.pooled
        == pytest.approx(link_counts.sum() / true_link_counts.sum())
    )
    assert (
        groups.recall.true_links == true_link_counts.sum()
        and groups.settings.cells.overlap > 1
    )


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
    ] * 2 + [[1.0], [1.0, 0.0, 0.0]]
    linked_rows = [
        (100, [1.0, 0.0], 1),
        (100, [1.0, 0.0], 1),
        (101, [1e300, -0.0], 1),
        (102, [1e-300, 0.0], 1),
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ] + [(n, [1.0, 0.0], None) for n in (50, 51)]
    vectors_df = spark.createDataFrame(
        [(*row, "extra") for row in [*isolated_rows, *linked_rows]], VECTOR_SCHEMA
    ).coalesce(2)
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
    expected_linked = [(vec_id, 3, 100, vec_id == 100) for vec_id, _, _ in linked_rows]
    assert (
        sorted(group_similar_embeddings(vectors_df, 0.93).rows.collect())
        == expected_isolated + expected_linked
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            spark.createDataFrame([], VECTOR_SCHEMA), 0.93
        ).rows.collect()
        == []
    )


def test_duplicate_ids_with_different_vectors_are_linked_independently(spark):
    vectors = make_clustered_vectors(40, 2, 0.05, 16)
    ids = [7 if i % 2 and i < 60 else 100 + i for i in range(len(vectors))]
    rows = [
        (vec_id, vector.tolist(), 1, "extra") for vec_id, vector in zip(ids, vectors)
    ]
    settings = GraphSettings(CellSettings(rows=32))
    groups = group_similar_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2), 0.93, settings
    )
    roots = [min(ids[i], ids[i ^ 1]) for i in range(len(ids))]
    assert sorted(groups.rows.collect()) == sorted(
        (vec_id, 1, root, vec_id == root) for vec_id, root in zip(ids, roots)
    )


def test_single_precision_vectors_are_verified_in_double_precision(spark):
    pair = np.array([[1, 0], [0.93, 0.3675]], np.float32)
    cosine = float(l2_normalize(pair.astype(np.float64))[1, 0])
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(pair)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    ).coalesce(1)
    for threshold, n_links in (cosine - 1e-12, 1), (cosine + 1e-12, 0):
        assert [
            row.n_links
            for row in group_similar_embeddings(vectors_df, threshold).rows.collect()
        ] == [n_links] * 2


def test_large_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(1, 300, 0.03, 17),
            make_clustered_vectors(150, 2, 0.22, 18),
        ]
    )
    labels = np.zeros(len(vectors))
    settings = GraphSettings(CellSettings(rows=40, overlap=1), audit_probes=0)
    groups = group_similar_embeddings(table(spark, vectors, labels), 0.93, settings)
    link_counts = np.array([row.n_links for row in sorted(groups.rows.collect())])
    isolated_pair_recall = link_counts[
        true_links(vectors, labels).sum(axis=1) == 1
    ].mean()
    assert isolated_pair_recall >= 0.95
    assert groups.recall.by_query == pytest.approx(isolated_pair_recall)


def test_probes_detect_low_recall_without_duplicates_and_audit_size_is_bounded(
    spark, monkeypatch
):
    audit_sizes = []
    original_true_links = recall_audit._true_links
    monkeypatch.setattr(
        recall_audit,
        "_true_links",
        lambda *args: audit_sizes.append(len(args[0])) or original_true_links(*args),
    )
    vectors = make_clustered_vectors(900, 1, 0, 19)
    settings = GraphSettings(
        CellSettings(rows=64, overlap=1), audit_rows=5, audit_probes=100, min_recall=0
    )
    groups = group_similar_embeddings(
        table(spark, vectors, np.zeros(900)), 0.93, settings
    )
    assert (
        audit_sizes == [105]
        and groups.recall.true_links == 100
        and 0.4 < groups.recall.lowest < 0.95
    )
    assert sorted(groups.rows.collect()) == [
        (vec_id, 0, vec_id, True) for vec_id in range(900)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        GraphSettings(CellSettings(rows=256), degree=1, exact=True),
        GraphSettings(CellSettings(rows=256), min_recall=0),
    ],
    ids=["exact search in a poor graph", "graph search"],
)
def test_finds_all_links_among_clustered_vectors(spark, settings):
    clustered = make_clustered_vectors(20, 50, 0.3, 21)
    vectors = l2_normalize(
        np.vstack(
            [
                clustered,
                clustered[::5] + np.random.default_rng(22).normal(0, 0.002, (200, 24)),
            ]
        )
    )
    labels = np.zeros(len(vectors))
    links = true_links(vectors, labels)
    rows = sorted(
        group_similar_embeddings(
            table(spark, vectors, labels), 0.93, settings
        ).rows.collect()
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    assert sum(row.n_links for row in rows) == links.sum()
    assert rows == [
        (vec_id, links[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_repeated_widening_falls_back_to_exact_search():
    assert GraphSettings().widened().widened().widened().widened().exact


def test_oversized_cells_split_recursively_and_near_duplicates_share_a_cell(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(1, 300, 0.03, 23),
            make_clustered_vectors(600, 1, 0, 24),
        ]
    )
    nodes_df = table(spark, vectors, np.zeros(900)).selectExpr(
        "binary('') block", "vec_id node", "embedding vector"
    )
    members = assign_overlapping_cells(
        nodes_df, 0.93, CellSettings(rows=40, overlap=2, fan_out=6)
    ).collect()
    assert {row.node for row in members} == set(range(900))
    assert max(Counter((row.cell, row.part) for row in members).values()) <= 100
    near_duplicates = [row for row in members if row.node < 300]
    assert len(near_duplicates) == 300 and {
        row.cell for row in members if row.parts > 1
    } == {row.cell for row in near_duplicates}


def test_linked_vectors_share_a_cell_when_overlap_is_limited_only_by_margin():
    vectors = make_clustered_vectors(300, 2, 0.25, 25)
    cells = find_nearest_cells(
        vectors, make_clustered_vectors(40, 1, 0, 26), 0.93, overlap=40
    ).to_pylist()
    assert all(
        set(cells[a]) & set(cells[b])
        for a, b in np.argwhere(true_links(vectors, np.zeros(600)))
    )
    assert np.mean([len(assigned_cells) for assigned_cells in cells]) < 20


def run_shard_search(
    vectors: np.ndarray, neighbours: list, parts: list, cores: list | None = None
) -> list[dict]:
    """Search one shard. Halo nodes have a null part. Passing (cell, part) pairs in ``cores`` sets ``crowded`` on all nodes."""
    columns = {
        "node": range(len(parts)),
        "vector": list(vectors),
        "part": pa.array(parts, pa.int64()),
    }
    list_columns = {"neighbours": neighbours, "cells": [cores and [0]] * len(parts)}
    columns |= {
        name: pa.array(values, pa.list_(pa.int64()))
        for name, values in list_columns.items()
    }
    columns["core"] = pa.array(
        cores or [None] * len(parts),
        pa.struct({"cell": pa.int64(), "part": pa.int64()}),
    )
    tile = pa.table(
        columns | {"copies": [1] * len(parts), "crowded": [bool(cores)] * len(parts)}
    )
    return shard_search.search_tile(tile, 0, (0, 0), 0.93, beam=4).to_pylist()


def find_shard_edges(
    vectors: np.ndarray, neighbours: list, parts: list
) -> set[tuple[int, int]]:
    return {
        (row["node"], row["parent"])
        for row in run_shard_search(vectors, neighbours, parts)
        if row["single"]
    }


def test_links_between_core_parts_are_not_double_counted_by_other_cells():
    cores = [(-1, 0), (-1, 0), (-1, 1), (-2, 1), None]
    rows = run_shard_search(
        make_clustered_vectors(1, 5, 0.01, 33), [list(range(5))] * 5, [0] * 5, cores
    )
    assert [
        sum(row["n_links"] for row in rows if row["node"] == node) for node in range(5)
    ] == [3, 3, 2, 4, 4]


def test_links_are_found_by_graph_traversal(monkeypatch):
    vectors = make_clustered_vectors(300, 2, 0.1, 27)
    zeros = [0] * 600
    shard = pa.table(
        {"node": range(600), "vector": list(vectors)}
        | dict.fromkeys(shard_search.PLACEMENT_COLUMNS, zeros)
    )
    neighbours = shard_search.build_adjacency(shard, 0.93, 12)["neighbours"].to_pylist()
    assert find_shard_edges(vectors, neighbours, zeros) == {
        (node, node + 1) for node in range(0, 600, 2)
    }
    assert len(find_shard_edges(vectors, [[]] * 600, zeros)) <= 32
    monkeypatch.setattr(shard_search, "range_search", lambda *_: False)
    assert find_shard_edges(vectors, neighbours, zeros) == set()


def test_search_follows_cross_shard_edges_to_halo_nodes():
    vectors = np.vstack(
        [make_clustered_vectors(200, 1, 0, 28), make_clustered_vectors(1, 3, 0.1, 29)]
    )
    neighbours = [*[[]] * 200, [201], [200, 202], None]
    assert find_shard_edges(vectors, neighbours, [0] * 202 + [None]) == {
        (200, 201),
        (200, 202),
        (201, 202),
    }
