"""Find 64-bit fingerprints within a given Hamming distance using bit-sliced comparison.

Fingerprints are stored transposed: word `b` of plane `p` holds bit `p` of the 64 fingerprints in
block `b`. One pass over the planes computes a fingerprint's distances to an entire block.
"""

from collections.abc import Iterator

import numpy as np

from pricelake.llm.texts import sizes_to_offsets, offsets_to_segment_ids

BITS = 64

_ALL_ONES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_PASS = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 planes of one word per block, zero-padding the last block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by `lane_masks`.

    Returns the indices of the comparisons with a match within Hamming distance `radius`, and the
    masks of their matching lanes. Each lane has a bit-sliced counter, initialised to overflow as
    soon as the distance exceeds the radius. A block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_ONES * np.uint64(bias >> i & 1))
        for i in range(width)
    ]
    active_idx = np.arange(len(queries))

    def compare_plane(plane: int) -> np.ndarray:
        return planes[plane].take(blocks) ^ -(
            queries >> np.uint64(plane) & np.uint64(1)
        )

    for start in range(0, BITS, _PLANES_PER_CHECK):
        for plane in range(start, start + _PLANES_PER_CHECK, 2):
            # A carry-save adder adds two planes to the lowest counter bit, leaving a single carry.
            diff_a = compare_plane(plane)
            diff_b = compare_plane(plane + 1)
            half_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (half_sum & counter_bits[0])
            counter_bits[0] ^= half_sum
            for i in range(1, width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lane_masks = lane_masks & ~carry
        remaining_idx = np.flatnonzero(lane_masks)
        active_idx, queries, blocks, lane_masks, *counter_bits = (
            values[remaining_idx]
            for values in (active_idx, queries, blocks, lane_masks, *counter_bits)
        )
        if not len(remaining_idx):
            break
    return active_idx, lane_masks


def iter_pairs_within_radius(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within `radius`, in batches of bounded size."""
    planes = to_bit_planes(fingerprints)
    bucket_ends = bucket_offsets[1:][offsets_to_segment_ids(bucket_offsets)]
    next_rows = np.arange(len(fingerprints)) + 1
    offsets = sizes_to_offsets(
        np.where(
            next_rows < bucket_ends,
            (bucket_ends - 1) // BITS - next_rows // BITS + 1,
            0,
        )
    )
    for start in range(0, offsets[-1], _COMPARISONS_PER_PASS):
        comparisons = np.arange(start, min(start + _COMPARISONS_PER_PASS, offsets[-1]))
        rows = np.searchsorted(offsets, comparisons, "right") - 1
        blocks = next_rows[rows] // BITS + comparisons - offsets[rows]
        # Compare only the lanes after the row itself and before the end of its bucket.
        skip_low = np.maximum(next_rows[rows] - blocks * BITS, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * BITS - bucket_ends[rows], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_ONES << skip_low) & (_ALL_ONES >> skip_high)
        hits, lane_masks = find_lanes_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        hit_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield rows[hits[hit_idx]], blocks[hits[hit_idx]] * BITS + lane_idx


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find), pointing every element at its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_spanning_forest(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span the connected components of the same-bucket pairs within `radius`.

    Each distinct fingerprint has at most one outgoing edge, which points to its component's root.
    """
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in iter_pairs_within_radius(
        fingerprints.view(np.uint64), bucket_offsets, radius
    ):
        roots = _union_sets(roots, node_ids[left], node_ids[right])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return distinct[non_roots], distinct[roots[non_roots]]
