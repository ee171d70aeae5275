import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.graph import find_reachable_nodes, transitive_closure
from tallyhouse.operators.joins import salted_inner_join
from tests.making import make_df, collect_sorted_rows

_rng = random.Random(11)
GRAPHS = {
    "tangle": [(_rng.randrange(25), _rng.randrange(25)) for _ in range(45)],
    "long ring": [(n, (n + 1) % 40) for n in range(40)],
    "no edges": [],
}


def reference_distances(edges, start_nodes) -> dict:
    distances = dict.fromkeys(start_nodes, 0)
    while frontier := {
        b: distances[a] + 1 for a, b in edges if a in distances and b not in distances
    }:
        distances |= frontier
    return distances


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_matches_bfs_from_every_node(edges):
    expected = {
        (a, b, distance)
        for a, _ in edges
        for b, distance in reference_distances(edges, [a]).items()
        if a != b
    }
    assert collect_sorted_rows(
        transitive_closure(make_df("source int, target int", *edges))
    ) == sorted(expected)


def test_salted_join_distributes_skewed_key_across_tasks(shrink_tasks):
    shrink_tasks(500)
    in_edges = [(n, 0) for n in range(1, 101)]
    out_edges = [(0, -n) for n in range(1, 101)]
    join_inputs = make_df("source int, via int", *in_edges, (7, 8)), make_df(
        "via int, target int", *out_edges, (8, 9)
    )
    paths = salted_inner_join(*join_inputs, "via", "source")
    rows_per_task = [
        row["count"] for row in paths.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 10_001 and max(rows_per_task) < 3_000

    closure = transitive_closure(
        make_df("source int, target int", *in_edges, *out_edges)
    )
    assert collect_sorted_rows(
        closure.groupBy("distance").agg(F.count_distinct("source", "target"))
    ) == [(1, 200), (2, 10_000)]


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachable_nodes_match_multi_source_bfs_per_origin(edges):
    seeds = {"x": [0, 3, 3, 12, 22, 31], "y": [99]}
    expected = [
        (origin, *node_distance)
        for origin, nodes in seeds.items()
        for node_distance in reference_distances(edges, nodes).items()
    ]
    seeds_df = make_df(
        "origin string, node int",
        *[(origin, node) for origin, nodes in seeds.items() for node in nodes],
    )
    assert collect_sorted_rows(
        find_reachable_nodes(seeds_df, make_df("source int, target int", *edges))
    ) == sorted(expected)


def test_traversals_read_few_checkpoints_without_version_files():
    edges = make_df("source int, target int", *[(n, n + 1) for n in range(24)])
    reachable = find_reachable_nodes(
        make_df("origin string, node int", ("x", 0)), edges
    )
    assert collect_sorted_rows(reachable) == [("x", n, n) for n in range(25)]
    for df in reachable, transitive_closure(edges.where("source < 3")):
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        checkpoint_dirs = {
            next(
                parent
                for parent in file.parents
                if parent.name.startswith("tallyhouse-")
            )
            for file in files
        }
        assert 0 < len(checkpoint_dirs) < 8
        assert not [
            file for directory in checkpoint_dirs for file in directory.rglob("*.json")
        ]
