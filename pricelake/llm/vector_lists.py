"""Inverted file (IVF) model for the vector index: a rotation, list centroids and a probe count."""

from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10
_TUNING_QUERIES = 256
_DISTANCES_PER_PASS = 1 << 20


def _shifted_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which preserves target ranking."""
    return (targets * targets).sum(axis=1) - 2 * points @ targets.T


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's `k` nearest targets, nearest first."""
    batches = np.array_split(
        points, len(points) * len(targets) // _DISTANCES_PER_PASS + 1
    )
    if k == 1:
        return np.concatenate(
            [
                _shifted_squared_distances(batch, targets).argmin(axis=1)[:, None]
                for batch in batches
            ]
        )
    return np.concatenate(
        [
            _shifted_squared_distances(batch, targets).argsort()[:, :k].copy()
            for batch in batches
        ]
    )


def _fit_kmeans(
    points: np.ndarray, num_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm, initialized from randomly chosen points."""
    centroids = points[
        rng.choice(len(points), min(num_lists, len(points)), replace=False)
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_indices(points, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _estimate_num_probes(
    points: np.ndarray, queries: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists the queries must probe to reach the target recall@10."""
    neighbour_lists = _find_nearest_indices(points, centroids, 1)[:, 0][
        _find_nearest_indices(queries, points, 10)
    ]
    probe_ranks = _find_nearest_indices(queries, centroids, len(centroids)).argsort(
        axis=1
    )
    return (
        int(
            np.quantile(
                np.take_along_axis(probe_ranks, neighbour_lists, axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )


@dataclass(frozen=True)
class ListModel:
    """IVF coarse quantizer. Centring on `origin` and applying `rotation` preserves distances."""

    origin: np.ndarray
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, recall: float, seed: int
    ) -> "ListModel":
        """Cluster the sample and tune the probe count by brute-force search on held-out vectors.

        The sample is deduplicated so that frequent vectors bias neither centroids nor tuning.
        Nearest neighbours are closer in the full table than in a sample, so the probe count is
        conservative.
        """
        rng = np.random.default_rng(seed)
        unique_vectors = rng.permutation(np.unique(sample, axis=0)).astype(np.float64)
        origin = np.median(unique_vectors, axis=0)
        rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
        holdout_size = min(_TUNING_QUERIES, len(unique_vectors) // 4)
        queries, points = np.split((unique_vectors - origin) @ rotation, [holdout_size])
        centroids = _fit_kmeans(points, num_lists, rng)
        num_probes = (
            _estimate_num_probes(points, queries, centroids, recall)
            if holdout_size
            else len(centroids)
        )
        return cls(origin, rotation, centroids, num_probes)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, k: int) -> np.ndarray:
        return _find_nearest_indices(rotated, self.centres, k)
