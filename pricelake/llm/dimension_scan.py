"""Nearest-neighbour search that scans dimensions in blocks and prunes candidates early.

After a random rotation, the first d of D dimensions account for about d / D of a squared distance.
A candidate is pruned if its partial distance significantly exceeds that fraction of the query's
current bound. The test is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search:
with Reliable and Efficient Distance Comparison Operations" (2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_VALUES_PER_PASS = 1 << 22
# Single-precision rounding error in a rotated vector, relative to its norm.
_ROUNDING_TOLERANCE = 1e-5
# Approximate cost of gathering one pair, relative to computing it in a matrix product.
_GATHER_COST = 16


class Vectors(NamedTuple):
    """IDs with their original and rotated vectors."""

    ids: np.ndarray
    original: np.ndarray
    rotated: np.ndarray


class Found(NamedTuple):
    """Search results as parallel arrays of query indices, neighbour IDs and distances."""

    queries: np.ndarray
    ids: np.ndarray
    distances: np.ndarray

    @classmethod
    def nothing(cls) -> "Found":
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def merge(self, other: "Found", k: int) -> "Found":
        """Merge two results, keeping the `k` nearest per query, sorted by distance and then ID."""
        queries, ids, distances = map(np.concatenate, zip(self, other, strict=True))
        order = np.lexsort((ids, distances, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k_idx = order[ranks < k]
        return Found(queries[top_k_idx], ids[top_k_idx], distances[top_k_idx])


def exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between corresponding rows in double precision."""
    diffs = left.astype(np.float64) - right
    return np.sqrt((diffs * diffs).sum(axis=-1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, using double precision to limit cancellation error."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    sq_distances = -2 * left @ right.T
    sq_distances += (left * left).sum(axis=1)[:, None]
    sq_distances += (right * right).sum(axis=1)
    return sq_distances


@dataclass(frozen=True)
class DimensionScan:
    """Scans dimensions in blocks of `width`. A larger `margin` makes pruning more conservative."""

    width: int = 16
    margin: float = 2.1

    def _column_blocks(
        self, queries: np.ndarray, bounds: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query and candidate blocks with per-query limits on partial squared distance."""
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        num_dims = queries.shape[1]
        limits = (bounds + _ROUNDING_TOLERANCE * (bounds + norms)) ** 2
        for start in range(0, num_dims, self.width):
            end = min(start + self.width, num_dims)
            fraction = min(end / num_dims * (1 + self.margin / np.sqrt(end)) ** 2, 1.0)
            yield queries[:, start:end].copy(), candidates[
                :, start:end
            ].copy(), limits * fraction

    def survivors(
        self, queries: np.ndarray, bounds: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices of unpruned query-candidate pairs and the number of values compared.

        Expects rotated vectors. Each block is a dense matrix product while many pairs are active.
        Once few remain, they are gathered and compared individually.
        """
        blocks = self._column_blocks(queries, bounds, candidates)
        partial_sums = np.zeros((len(queries), len(candidates)))
        num_compared = 0
        is_active = np.ones(partial_sums.shape, bool)
        for left, right, limits in blocks:
            partial_sums += _squared_distances(left, right)
            num_compared += len(left) * right.size
            is_active &= ~(partial_sums > limits[:, None])
            if _GATHER_COST * np.count_nonzero(is_active) < is_active.size:
                break
        (query_idx, candidate_idx), partial_sums = (
            np.nonzero(is_active),
            partial_sums[is_active],
        )
        for left, right, limits in blocks:
            diffs = left.take(query_idx, axis=0) - right.take(candidate_idx, axis=0)
            partial_sums += np.einsum("ij,ij->i", diffs, diffs, dtype=np.float64)
            num_compared += diffs.size
            passed = np.flatnonzero(~(partial_sums > limits.take(query_idx)))
            query_idx = query_idx[passed]
            candidate_idx = candidate_idx[passed]
            partial_sums = partial_sums[passed]
        return query_idx, candidate_idx, num_compared

    def nearest(
        self, queries: Vectors, bounds: np.ndarray, candidates: Vectors, k: int
    ) -> Found:
        """Find each query's `k` nearest neighbours within its distance bound, excluding its own ID.

        Candidates are processed in batches, and each batch's results tighten the bounds for the
        next. Exact distances are computed on the original vectors, only for unpruned candidates.
        """
        top_k, bounds = Found.nothing(), bounds.copy()
        batch_size = int(
            np.clip(
                _VALUES_PER_PASS // max(queries.original.size, 1), 1, max(128, 4 * k)
            )
        )
        for start in range(0, len(candidates.ids), batch_size):
            ids, original, rotated = (
                values[start : start + batch_size] for values in candidates
            )
            query_idx, candidate_idx, _ = self.survivors(
                queries.rotated, bounds, rotated
            )
            distances = exact_distances(
                queries.original[query_idx], original[candidate_idx]
            )
            is_match = (distances <= bounds[query_idx]) & (
                queries.ids[query_idx] != ids[candidate_idx]
            )
            top_k = top_k.merge(
                Found(
                    query_idx[is_match],
                    ids[candidate_idx[is_match]],
                    distances[is_match],
                ),
                k,
            )
            ranks = np.arange(len(top_k.ids)) - np.searchsorted(
                top_k.queries, top_k.queries
            )
            is_kth = ranks == k - 1
            bounds[top_k.queries[is_kth]] = top_k.distances[is_kth]
        return top_k
