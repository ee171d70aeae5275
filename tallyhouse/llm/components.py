"""Connected components of an edge table of any size, each identified by its minimum node id.

An edge always points from a node to a smaller ``parent``. Each iteration hooks a node's parents onto the smallest one
and repoints the node to its grandparent (pointer jumping), then each task contracts its local edges. The edge count
never grows. Each iteration is materialized in the shared work directory, so losing an executor recomputes at most one.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every connected node except the smallest of each component.

    ``edges`` has the columns ``node`` and ``parent``, in either direction. Self-loops, duplicates and nulls are
    ignored.
    """
    edges = materialize(
        edges.select("node", "parent").where(F.col("node") != F.col("parent")), "links"
    )
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        -(-edges.count() // EDGES_PER_TASK),
    )
    while True:
        edges = materialize(
            map_batches(edges.coalesce(n_partitions), _contract_batches, EDGE_SCHEMA),
            "links",
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = _hook_and_jump(edges)


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contract batches of edges into star edges with the same connectivity, using a bounded buffer."""
    buffer, n_buffered = [], 0
    for endpoints in edge_batches:
        buffer.append(endpoints)
        n_buffered += len(endpoints[0])
        if n_buffered >= EDGES_PER_TASK:
            yield build_star_edges(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield build_star_edges(*map(np.concatenate, zip(*buffer)))


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node reachable through the given edges."""
    encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
    nodes = np.sort(encoded.dictionary.to_numpy())
    left, right = nodes.searchsorted(encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ].reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("has_parent") == 1) & (F.count("*") > 1)).alias("busy")
    )
    return node_flags.agg(F.count_if("busy")).first()[0] == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping.

    After contraction a node has at most one parent per batch of edges, so the collected set of parents stays small even
    for high-degree nodes.
    """
    parent_sets = edges.groupBy("node").agg(
        F.min("parent").alias("parent"), F.collect_set("parent").alias("parents")
    )
    hooked = parent_sets.selectExpr(
        "explode(array_append(array_remove(parents, parent), node)) AS node", "parent"
    )
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup(hooked, grandparents, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )
