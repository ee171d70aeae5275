"""K-means over embeddings in integer arithmetic, so results don't depend on the Spark cluster or on row order.

The quantized vectors are materialized once. Each iteration scans them, and each task emits only a count and a vector of
partial sums per centroid. Vectors are never shuffled, so skewed cluster sizes add no cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import get_run_offsets
from tallyhouse.llm.bisectors import Bisectors, widened
from tallyhouse.llm.tasks import to_pyarrow_schema, map_batches
from tallyhouse.sources.files import materialize

# Each iteration collects and broadcasts the centroids, from which tasks derive the bisectors. This caps them at 32 MB.
MAX_CENTROID_VALUES = 2**22
_LONG_MAX = 2**63 - 1
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<long>, n_vectors long, cluster_inertia long"
)


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance``. ``inertia`` is the sum of those distances.
    ``clusters`` has one row per cluster, including empty ones: ``cluster``, ``centroid``, ``n_vectors`` and
    ``cluster_inertia``.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int | None


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    dimensions: int,
    rounds: int,
    scale: int = 1_024,
    seed: int = 0,
) -> Clustering:
    """Run k-means on rows (``vec_id``, ``embedding``), quantizing each component to floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floor of its
    cluster's mean. Empty clusters keep their centroid. A final pass assigns the vectors to the resulting centroids.

    A vector is dropped if it is null, has the wrong length, or has a component that is null, non-finite or too large
    for a 64-bit integer. Duplicate rows count separately and may produce identical initial centroids. Rows with a null
    id are picked last for initialization. With fewer vectors than clusters, each vector initializes one cluster, and
    empty input gives no rows. A distance or inertia that overflows 64 bits is null, though the assignment is still
    exact. Other columns are ignored.
    """
    _validate_centroid_size(n_clusters, dimensions)
    spark = vectors.sparkSession
    points = materialize(_quantize_vectors(vectors, dimensions, scale), "quantized")
    centroids = _init_centroids(points, n_clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(prev_centroids, centroids):
            break

    assignments = materialize(_assign_clusters(points, centroids), "assignments")
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    # Replace null (overflowed) distances with _LONG_MAX + 1, so any sum that includes one also becomes null.
    distance = F.coalesce(
        F.col("distance").cast("decimal(38,0)"), F.expr(f"{_LONG_MAX + 1}BD")
    )
    for cluster, size, inertia in (
        assignments.groupBy("cluster").agg(F.count("*"), F.sum(distance)).collect()
    ):
        sizes[cluster], inertias[cluster] = size, int(inertia)
    columns = [
        list(range(len(centroids))),
        centroids.tolist(),
        sizes,
        list(map(_to_long_or_none, inertias)),
    ]
    clusters = spark.createDataFrame(
        pa.table(columns, schema=to_pyarrow_schema(_CLUSTERS_SCHEMA)), _CLUSTERS_SCHEMA
    )
    return Clustering(assignments, clusters, _to_long_or_none(sum(inertias)))


def assign_vectors(
    vectors: DataFrame, clusters: DataFrame, scale: int = 1_024
) -> DataFrame:
    """Assign new vectors to the ``clusters`` of a ``Clustering``, returning ``vec_id``, ``cluster`` and ``distance``.

    ``scale`` must match the value used to fit the clusters. Centroids are not updated, so this is a single scan with no
    shuffle. Invalid vectors, duplicates and ties are handled as in ``cluster_vectors``. If ``clusters`` is empty, so is
    the result.
    """
    n_clusters, dimensions = clusters.agg(
        F.count("*"), F.coalesce(F.max(F.size("centroid")), F.lit(1))
    ).first()
    _validate_centroid_size(max(n_clusters, 1), dimensions)
    cluster_rows = sorted(clusters.select("cluster", "centroid").collect())
    centroids = np.array([row.centroid for row in cluster_rows], np.int64).reshape(
        -1, dimensions
    )
    points = _quantize_vectors(vectors, dimensions, scale).where(F.lit(n_clusters > 0))
    cluster_ids = F.lit([row.cluster for row in cluster_rows]).cast("array<int>")
    return _assign_clusters(points, centroids).withColumn(
        "cluster", cluster_ids[F.col("cluster")]
    )


def _validate_centroid_size(n_clusters: int, dimensions: int) -> None:
    if min(n_clusters, dimensions) < 1 or n_clusters * dimensions > MAX_CENTROID_VALUES:
        raise ValueError(
            f"clusters and dimensions must be positive and make at most {MAX_CENTROID_VALUES} numbers"
        )


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    fits_in_long = F.forall(
        "embedding", lambda component: F.abs(component * scale) < 2.0**63
    )
    point = F.transform("embedding", lambda component: F.floor(component * scale))
    return typed.where((F.array_size("embedding") == dimensions) & fits_in_long).select(
        "vec_id", point.alias("point")
    )


def _init_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled_rows = (
        points.withColumn("lot", id_hash)
        .orderBy(F.asc_nulls_last("lot"), "point")
        .take(count)
    )
    return np.array([row.point for row in sampled_rows], np.int64)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    centroids_bc, (n_clusters, dimensions) = (
        points.sparkSession.sparkContext.broadcast(centroids),
        centroids.shape,
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        bisectors = Bisectors(centroids_bc.value)
        # The last column holds the vector count.
        totals = np.zeros((n_clusters, dimensions + 1), object)
        for batch in batches:
            matrix = _batch_to_matrix(batch)
            cluster_ids = bisectors.nearest(matrix)
            order = np.argsort(cluster_ids)
            offsets = get_run_offsets(cluster_ids[order])
            sums = np.column_stack(
                [
                    np.add.reduceat(widened(matrix)[order], offsets[:-1]),
                    np.diff(offsets),
                ]
            )
            totals[cluster_ids[order[offsets[:-1]]]] += sums.astype(object)
        flat_indices = np.flatnonzero(totals)
        yield flat_indices, pa.array(
            totals.flat[flat_indices].tolist(), pa.decimal128(38)
        )

    partial_sums = map_batches(
        points.select("point"), sum_partition, "place long, total decimal(38,0)"
    )
    totals = np.zeros((n_clusters, dimensions + 1), object)
    for sum_batch in (
        partial_sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .to_batches()
    ):
        totals.flat[sum_batch["place"].to_numpy()] = np.array(
            list(map(int, sum_batch["total"].to_pylist())), object
        )
    centroids_bc.destroy()
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        bisectors = Bisectors(centroids_bc.value)
        for batch in batches:
            matrix = _batch_to_matrix(batch)
            cluster_ids = bisectors.nearest(matrix)
            distances = bisectors.squared_distances(matrix, cluster_ids)
            clipped_distances = np.minimum(distances, _LONG_MAX).astype(np.int64)
            yield batch["vec_id"], cluster_ids, pa.array(
                clipped_distances, mask=distances > _LONG_MAX
            )

    return map_batches(
        points, assign_partition, "vec_id long, cluster int, distance long"
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _to_long_or_none(value: int) -> int | None:
    return value if value <= _LONG_MAX else None
