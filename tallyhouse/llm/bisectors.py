"""Nearest-centroid assignment for integer vectors, using sign tests against bisecting hyperplanes.

A point ``x`` is strictly closer to ``b`` than to ``a`` if and only if ``2 * dot(b - a, x) > dot(b, b) - dot(a, a)``.
Both sides are integers, so rounding error cannot affect tie-breaking.
"""

import math

import numpy as np

# Limits the cached normal vectors to 32 MB.
MAX_CACHED_VALUES = 2**22


class Bisectors:
    """Bisecting hyperplanes (normals and thresholds) between each centroid and all lower-indexed centroids.

    The number of hyperplanes is quadratic in the number of centroids, so only those that fit in ``max_cached_values``
    are precomputed and cached. The rest are computed on demand, with identical results.
    """

    def __init__(
        self, centroids: np.ndarray, max_cached_values: int = MAX_CACHED_VALUES
    ):
        self.centroids = widened(centroids)
        self._squares = (self.centroids * self.centroids).sum(axis=1)
        n_cached = min(
            len(centroids), math.isqrt(2 * max_cached_values // centroids.shape[1])
        )
        self._held = [self._planes(index) for index in range(n_cached)]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties resolve to the lowest index."""
        points, labels = widened(points), np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            normals, thresholds = (
                self._held[candidate]
                if candidate < len(self._held)
                else self._planes(candidate)
            )
            labels[
                np.einsum("ij,ij->i", points, normals[labels]) > thresholds[labels]
            ] = candidate
        return labels

    def squared_distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        residuals = widened(points) - self.centroids[labels]
        return (residuals * residuals).sum(axis=1)

    def _planes(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            2 * (self.centroids[index] - self.centroids[:index]),
            self._squares[index] - self._squares[:index],
        )


def widened(vectors: np.ndarray) -> np.ndarray:
    """Upcast to arbitrary-precision Python integers if dot products could overflow int64. Values are unchanged."""
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    return (
        vectors if 4 * max_abs**2 * vectors.shape[1] < 2**63 else vectors.astype(object)
    )
