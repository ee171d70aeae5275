import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bisectors import MAX_CACHED_VALUES, Bisectors
from tallyhouse.llm.clustering import assign_vectors, cluster_vectors

VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, point string, cluster string, lot string"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return (squared distance, index) for the nearest centroid."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_clustering(
    rows: list[tuple], n_clusters: int, dimensions: int, rounds: int, seed: int = 0
) -> tuple:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and abs(1024 * x) < 2**63 for x in vector)
    ]
    candidates = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), point) for vec_id, point in points
    )
    centroids = [point for *_, point in candidates[:n_clusters]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *reversed(nearest(point, centroids))) for vec_id, point in points
    ], centroids


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], VECTOR_SCHEMA
    ).coalesce(3)


@pytest.mark.parametrize("held_numbers", [0, 30, MAX_CACHED_VALUES])
@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32), st.integers(1, 9), *[st.sampled_from([2, 10**9, 2**62])] * 2
)
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    held_numbers, seed, n_centroids, centroid_bound, point_bound
):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-centroid_bound, centroid_bound, (n_centroids, 3))
    points = rng.integers(-point_bound, point_bound, (40, 3))
    bisectors = Bisectors(centroids, held_numbers)
    nearest_indices = bisectors.nearest(points)
    actual = zip(
        bisectors.squared_distances(points, nearest_indices).tolist(),
        nearest_indices.tolist(),
    )
    assert list(actual) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


@pytest.mark.parametrize("n_clusters, rounds", [(4, 0), (5, 3), (200, 2)])
def test_clusters_match_reference_on_edge_case_rows(spark, n_clusters, rounds):
    grid_vectors = (np.random.default_rng(51).integers(-6, 6, (90, 2)) / 2048).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 0.0],
    ]
    rows = [
        *enumerate(grid_vectors + invalid_vectors),
        *enumerate(grid_vectors[:30]),
        (3, [-0.0, 0.0]),
        (None, [0.5, -0.5]),
    ]
    assignments, centroids = reference_clustering(rows, n_clusters, 2, rounds)
    result = cluster_vectors(table(spark, rows), n_clusters, 2, rounds)
    assert Counter(map(tuple, result.assignments.collect())) == Counter(assignments)
    distances_by_cluster = [
        [distance for _, cluster, distance in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    expected = [
        (n, centroids[n], len(distances), sum(distances))
        for n, distances in enumerate(distances_by_cluster)
    ]
    assert sorted(result.clusters.collect()) == expected and result.inertia == sum(
        map(sum, distances_by_cluster)
    )


def test_large_coordinates_are_assigned_exactly_and_overflowing_distances_are_null(
    spark,
):
    rows = [(0, [0.0]), (1, [1.0]), (2, [8e15]), (3, [7e15]), (4, [8.5e15])]
    assignments, centroids = reference_clustering(rows, 2, 1, 3)
    result = cluster_vectors(table(spark, rows), 2, 1, 3)
    assert sorted(result.assignments.collect()) == [
        (i, n, d if d < 2**63 else None) for i, n, d in assignments
    ]
    clusters = sorted(result.clusters.collect())
    assert [row.centroid for row in clusters] == centroids
    assert {row.cluster_inertia for row in clusters} == {
        2 * 512**2,
        None,
    } and result.inertia is None


def test_assigns_new_vectors_to_nearest_existing_cluster(spark):
    rows = list(
        enumerate((np.random.default_rng(52).integers(-6, 6, (80, 2)) / 1024).tolist())
    )
    clusters_df = cluster_vectors(table(spark, rows[:40]), 4, 2, 1).clusters.where(
        "cluster > 0"
    )
    centroids = reference_clustering(rows[:40], 4, 2, 1)[1][1:]
    new_rows = [*rows[40:], rows[40], (None, [0.0, 0.0])]
    expected = [
        (vec_id, *nearest([1024 * x for x in vector], centroids))
        for vec_id, vector in new_rows
    ]
    vectors_df = table(
        spark, [*new_rows, (90, None), (91, [1.0]), (92, [math.nan, 0.0])]
    )
    actual = (
        assign_vectors(vectors_df, clusters_df)
        .selectExpr("vec_id", "distance", "cluster - 1")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert assign_vectors(vectors_df, clusters_df.limit(0)).collect() == []
    assert assign_vectors(table(spark, []), clusters_df).collect() == []


def test_empty_input_returns_no_rows(spark):
    result = cluster_vectors(table(spark, []), 8, 64, 10)
    assert (
        result.assignments.collect(),
        result.clusters.collect(),
        result.inertia,
    ) == ([], [], 0)


def test_assignments_are_exact_when_bisectors_exceed_cache_limit(spark):
    points = np.random.default_rng(53).integers(-2, 3, (2_000, 64))
    result = cluster_vectors(
        table(spark, list(enumerate((points / 1024).tolist()))), 1_500, 64, rounds=1
    )
    centroids = np.array([row.centroid for row in sorted(result.clusters.collect())])
    distances_by_point = [((centroids - point) ** 2).sum(axis=1) for point in points]
    assert len(centroids) == 1_500
    assert sorted(result.assignments.collect()) == [
        (n, distances.argmin(), distances.min())
        for n, distances in enumerate(distances_by_point)
    ]


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        cluster_vectors(table(spark, []), 100_000, 64, 1)


def test_query_matches_reference_clustering(spark, small_dir):
    input_rows = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    assignments, centroids = reference_clustering(
        [(row["vec_id"], row["embedding"]) for row in input_rows], 8, 64, 10, 3
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == n)
        for n in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (vec_id, n, distance, inertias[n], sum(inertias), digests[n])
        for vec_id, n, distance in assignments
    ]
    assert sorted(queries.embedding_clusters(spark, small_dir).collect()) == sorted(
        expected
    )
