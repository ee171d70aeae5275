"""Hierarchical clustering of vectors into overlapping cells of bounded size. Oversized cells are split recursively.

A vector is assigned to its nearest centroid's cell, and to the next nearest cells if it is close to their bisectors.
If two matching vectors have different nearest centroids, one is within half the distance threshold of the bisector, so
that margin loses no matches. It also keeps a group of near-duplicates, which gets its own centroid, out of other cells.

By the triangle inequality, vectors within half the angular threshold of their centroid all match each other. If they
exceed one shard's capacity, they form the cell's core.

Each cell's centroids are fitted on a bounded sample in a single task, then all of its vectors are assigned to them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, list_array
from tallyhouse.llm.tasks import to_pyarrow_schema
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize
from tallyhouse.sources.workers import ship_package

CELL_KEYS = ["block", "cell"]
_KMEANS_STEPS = 6
_ROUTING_BATCH_ROWS = 8_192
# A cell that retains more than this fraction of its parent consists of near-duplicates that clustering can't separate.
_TIGHT_SHARE = 0.9
# Safety margin on the core boundary, so that floating-point rounding can't invalidate a match within the core.
_CORE_MARGIN = 1e-9
_CODEBOOK_SCHEMA = "block binary, cell long, size long, centroids array<float>"


@dataclass(frozen=True)
class CellSettings:
    """Clustering settings. Cells have a target size of ``rows`` vectors and a capacity of twice that.

    Each level splits a cell into at most ``fan_out`` children, sampling ``fit_rows`` vectors per centroid for fitting.
    A vector is assigned to at most ``overlap`` cells at each level.
    """

    rows: int = 512
    overlap: int = 4
    fan_out: int = 1_024
    fit_rows: int = 32


def assign_overlapping_cells(
    nodes: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Return one row per ``block``, ``node`` and assigned ``cell``, with the node's ``vector``.

    An oversized cell that can't be split is hash-partitioned into ``parts`` shards; in other cells ``part`` is 0. The
    first ``core_parts`` shards hold the cell's core. A node belongs to at most one core: that of the cell reached by
    following its nearest centroid at every level.
    """
    ship_package(nodes.sparkSession)
    size = F.col("size")
    capacity = 2 * settings.rows
    leaf_cells = []
    members = nodes.selectExpr(
        "block",
        "node",
        "vector",
        "0L AS cell",
        "double('inf') AS parent_size",
        "true AS at_home",
        "false AS central",
    )
    while True:
        core_size = F.when(
            F.count_if("central") > capacity, F.count_if("central")
        ).alias("core_size")
        sizes = (
            members.groupBy(*CELL_KEYS, "parent_size")
            .agg(F.count("*").alias("size"), core_size)
            .where(size > capacity)
        )
        can_split = (size <= _TIGHT_SHARE * F.col("parent_size")) & F.lit(
            settings.fan_out > settings.overlap
        )
        oversized = materialize(
            sizes.select(*CELL_KEYS, "size", "core_size", can_split.alias("splits")),
            "large-cells",
        )
        with_sizes = lookup(members.drop("parent_size"), oversized, CELL_KEYS).fillna(
            {"size": 1, "core_size": 0, "splits": False}
        )
        leaf_cells.append(with_sizes.where(~F.col("splits")))
        if oversized.where("splits").isEmpty():
            break
        members = _split_cells(
            with_sizes.where("splits").drop("splits", "central", "core_size"),
            threshold,
            settings,
        )
    return _hash_partition_cells(union_all(leaf_cells), capacity)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of finite numbers to a float64 matrix with L2-normalized rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, threshold: float, overlap: int
) -> pa.ListArray:
    """Return the indices of the centroids that each unit vector is assigned to, nearest first."""
    rows = np.arange(len(points))[:, None]
    cosines = points @ centroids.T
    nearest = np.argpartition(-cosines, min(overlap, len(centroids)) - 1, axis=1)[
        :, :overlap
    ]
    nearest = nearest[rows, np.argsort(-cosines[rows, nearest], axis=1)]
    primary = nearest[:, :1]
    distances = np.linalg.norm(centroids[primary] - centroids[nearest], axis=2)
    in_margin = (
        cosines[rows, primary] - cosines[rows, nearest]
        <= distances * math.sqrt(max(2 - 2 * threshold, 0)) / 2
    )
    return list_array(
        nearest[in_margin].astype(np.int32), lengths_to_offsets(in_margin.sum(axis=1))
    )


def _hash_partition_cells(members: DataFrame, capacity: int) -> DataFrame:
    core_size = F.col("core_size")
    node_hash = F.xxhash64("node")
    core_parts = F.ceil(core_size / capacity)
    outer_parts = F.ceil((F.col("size") - core_size) / capacity)
    in_core = F.col("central") & (core_parts > 0)
    part = F.when(in_core, F.pmod(node_hash, core_parts)).otherwise(
        core_parts + F.pmod(node_hash, outer_parts)
    )
    partition_cols = (
        part.alias("part"),
        (core_parts + outer_parts).alias("parts"),
        core_parts.alias("core_parts"),
    )
    return members.select(*CELL_KEYS, "node", "vector", *partition_cols)


def _split_cells(
    members: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Split cells and return the child cells' members. Each vector is materialized once, with its list of cells."""
    codebook_schema = to_pyarrow_schema(_CODEBOOK_SCHEMA)
    size = F.col("size")

    def fit_codebook(key: tuple, sample: pa.Table) -> pa.Table:
        *cell, count = (value.as_py() for value in key)
        centroids = _fit_centroids(
            to_unit_vectors(sample.sort_by("lot")["vector"]).astype(np.float32),
            count,
            threshold,
        )
        return pa.table(
            [*([value] for value in cell), [centroids.ravel()]], schema=codebook_schema
        )

    def assign_child_cells(rows: pa.Table, codebook: pa.Table) -> pa.Table:
        children = pa.array([], pa.list_(pa.int32()))
        is_central = np.zeros(0, bool)
        if len(rows):
            points = to_unit_vectors(rows["vector"])
            centroids = (
                codebook["centroids"][0].values.to_numpy().reshape(-1, points.shape[1])
            )
            children = find_nearest_cells(
                points.astype(np.float32), centroids, threshold, settings.overlap
            )
            nearest = normalize_rows(centroids.astype(np.float64))[
                pc.list_element(children, 0).to_numpy()
            ]
            is_central = (
                np.einsum("ij,ij->i", points, nearest)
                >= math.sqrt(max(1 + threshold, 0) / 2) + _CORE_MARGIN
            )
        assignments = rows.drop_columns("slice").append_column("children", children)
        return assignments.append_column("central", pa.array(is_central))

    n_centroids = F.least(
        F.ceil(size * settings.overlap / settings.rows), F.lit(settings.fan_out)
    )
    hashed = members.withColumns(
        {"count": n_centroids, "lot": F.xxhash64("node", "cell")}
    )
    sample = hashed.where(F.pmod("lot", size) < F.col("count") * settings.fit_rows)
    n_slices = F.ceil(size / _ROUTING_BATCH_ROWS)
    codebooks = sample.groupBy(*CELL_KEYS, "size", "count").applyInArrow(
        fit_codebook, _CODEBOOK_SCHEMA
    )
    codebooks = codebooks.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).groupBy(*CELL_KEYS, "slice")
    salted = members.withColumn("slice", F.pmod(F.xxhash64("node"), n_slices)).groupBy(
        *CELL_KEYS, "slice"
    )
    schema = (
        f"{members.schema.toNullable().toDDL()}, children array<int>, central boolean"
    )
    assignments = materialize(
        salted.cogroup(codebooks).applyInArrow(assign_child_cells, schema), "routed"
    )
    return assignments.select(
        "*", F.posexplode("children").alias("nearer", "child")
    ).selectExpr(
        "block",
        "node",
        "vector",
        "xxhash64(cell, child) AS cell",
        "double(size) AS parent_size",
        "at_home AND nearer = 0 AS at_home",
        "at_home AND nearer = 0 AND central AS central",
    )


def _fit_centroids(points: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Run spherical k-means, merging centroids with similarity >= ``threshold`` to keep near-duplicates together."""
    centroids = _deduplicate_centroids(points[: 4 * count], threshold)[:count]
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(points, -(-len(points) // 4_096)):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = _deduplicate_centroids(
            normalize_rows(sums + 1e-6 * centroids), threshold
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]
