"""Plan how to pack pieces into sequences using only a histogram of piece lengths.

The method is the linear grouping of Fernandez de la Vega and Lueker, "Bin packing can be solved
within 1 + e in linear time" (1981). Sequences with the same layout are handled as one batch, so
plan size and running time depend on the capacity, not on the number of pieces.
"""

import bisect
import itertools
import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pricelake.llm.texts import sizes_to_offsets

_MAX_PIVOTS_PER_GROUP = 40
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class Batch(NamedTuple):
    """A batch of `count` sequences with the same layout, each with `room` capacity remaining.

    `fill` lists the contents of each sequence as (piece length, number of pieces) pairs.
    """

    room: int
    count: int
    fill: tuple[tuple[int, int], ...] = ()

    def add(self, count: int, length: int, pieces_per_seq: int) -> "Batch":
        """Return `count` of these sequences, each with `pieces_per_seq` more pieces of `length`."""
        return Batch(
            self.room - length * pieces_per_seq,
            count,
            (*self.fill, (length, pieces_per_seq)),
        )


def build_linear_groups(
    length_counts: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Split the pieces, longest first, into equal-count groups keyed by their maximum length.

    Groups that round up to the same length are merged.
    """
    group_size = -(-sum(length_counts.values()) // groups)
    groups_by_size = {}
    free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups_by_size.setdefault(length, Counter())
                free_slots = group_size
            assigned = min(count, free_slots)
            group[length] += assigned
            count = count - assigned
            free_slots = free_slots - assigned
    return groups_by_size


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, count) pairs that minimise the number of sequences.

    A configuration lists the sizes packed into one sequence. Every size must exceed a quarter of
    the capacity, so a configuration has at most three. The linear programme is solved by the
    revised simplex method with column generation: each step adds the configuration with the
    highest value under the current dual prices. The solution is then rounded down.
    """
    sizes = np.array([0, *sorted(demand)])  # Size 0 represents an empty slot.
    first, second = np.nonzero(np.triu(sizes[:, None] + sizes <= capacity))
    largest_third = (
        np.searchsorted(sizes, capacity - sizes[first] - sizes[second], "right") - 1
    )

    n = len(demand)
    basis = [[size] for size in sizes[1:].tolist()]
    basis_inv = np.eye(n)
    # Perturb the demands to avoid stalling: equal demands would tie at almost every pivot.
    solution = (
        np.array([demand[size] for size in sizes[1:]])
        + np.random.default_rng(0).random(n) / 1e4
    )
    for _ in range(_MAX_PIVOTS_PER_GROUP * n):
        duals = np.concatenate([[0.0], basis_inv.sum(axis=0)])
        values = (
            duals[first] + duals[second] + np.maximum.accumulate(duals)[largest_third]
        )
        entering = values.argmax()
        if values[entering] <= 1 + 1e-7:
            break
        third = duals[: largest_third[entering] + 1].argmax()
        slots = np.array(
            [slot for slot in (first[entering], second[entering], third) if slot]
        )
        direction = basis_inv[:, slots - 1].sum(axis=1)
        ratios = np.divide(
            solution, direction, out=np.full(n, np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis_inv[leaving], solution[leaving] = pivot_row, ratios[leaving]
        basis[leaving] = sizes[slots].tolist()
    return [
        (config, int(count + 0.01))
        for config, count in zip(basis, solution, strict=True)
    ]


def _assign_group_pieces(batch: Batch, group: Counter) -> Iterator[Batch]:
    """Assign one piece from `group` to each sequence in the batch, updating `group` in place."""
    remaining, lengths = batch.count, deque(+group)
    while remaining:
        length = lengths.popleft()
        assigned = min(remaining, group[length])
        group[length], remaining = group[length] - assigned, remaining - assigned
        yield batch.add(assigned, length, 1)


def pack_best_fit_decreasing(
    batches: list[Batch], length_counts: Mapping[int, int], capacity: int
) -> list[Batch]:
    """Put each piece, longest first, into the fullest sequence that has room, or into a new one."""
    batches = sorted(batches)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(batches, (length,))
            is_new = index == len(batches)
            batch = Batch(capacity, remaining) if is_new else batches.pop(index)
            pieces_per_seq = min(batch.room // length, remaining)
            n_filled = min(batch.count, remaining // pieces_per_seq)
            bisect.insort(batches, batch.add(n_filled, length, pieces_per_seq))
            if n_filled < batch.count and not is_new:
                bisect.insort(batches, batch._replace(count=batch.count - n_filled))
            remaining -= n_filled * pieces_per_seq
    return batches


def _build_packing_plan(
    length_counts: Mapping[int, int], capacity: int, groups: int, threshold: int
) -> list[Batch]:
    """Pack pieces longer than `threshold` with the configuration LP, and the rest by best fit."""
    groups_by_size = build_linear_groups(
        {n: count for n, count in length_counts.items() if n > threshold}, groups
    )
    demand = {size: group.total() for size, group in groups_by_size.items()}
    batches = []
    for config, count in solve_configuration_lp(demand, capacity):
        count = min(
            count,
            *(groups_by_size[size].total() // config.count(size) for size in config)
        )
        config_batches = [Batch(capacity, count)]
        for size in config:
            config_batches = [
                part
                for batch in config_batches
                for part in _assign_group_pieces(batch, groups_by_size[size])
            ]
        batches += config_batches
    remaining = Counter(
        {n: count for n, count in length_counts.items() if n <= threshold}
    )
    for group in groups_by_size.values():
        remaining.update(group)
    return pack_best_fit_decreasing(batches, remaining, capacity)


def plan_batches(
    length_counts: Mapping[int, int], capacity: int, groups: int
) -> list[Batch]:
    """Try large-piece thresholds of 1/3 and 1/4 of capacity; return the plan with fewer sequences.

    The first leaves more pieces to fill the gaps caused by rounding. The second finds triples that
    best fit would miss, which matters when small pieces are scarce.
    """
    plans = (
        _build_packing_plan(length_counts, capacity, groups, capacity // divisor)
        for divisor in (3, 4)
    )
    return min(plans, key=lambda batches: sum(batch.count for batch in batches))


@dataclass(frozen=True)
class Seating:
    """Lookup table from a piece's global rank by length to its sequence and offset.

    Entry `i` covers the ranks starting at `first_rank[i]`, with `times[i]` pieces per sequence.
    Sequence ids are permuted by `stride`, so that reading them in order interleaves the batches.
    """

    sequences: int
    stride: int
    first_rank: np.ndarray
    length: np.ndarray
    times: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, batches: list[Batch]) -> "Seating":
        entries, n_sequences = [], 0
        for batch in batches:
            offset = 0
            for length, pieces_per_seq in batch.fill:
                entries.append(
                    (
                        length,
                        pieces_per_seq,
                        n_sequences,
                        offset,
                        batch.count * pieces_per_seq,
                    )
                )
                offset += length * pieces_per_seq
            n_sequences += batch.count
        *columns, piece_counts = np.array(sorted(entries), np.int64).reshape(-1, 5).T
        initial_stride = min(
            round(n_sequences * _GOLDEN_SECTION), (1 << 62) // max(n_sequences, 1)
        )
        stride = next(
            n for n in itertools.count(initial_stride) if math.gcd(n, n_sequences) == 1
        )
        return cls(n_sequences, stride, sizes_to_offsets(piece_counts)[:-1], *columns)

    def seats(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and the offset within that sequence for each rank."""
        entry = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence, slot = np.divmod(ranks - self.first_rank[entry], self.times[entry])
        offset = self.offset[entry] + slot * self.length[entry]
        return (
            self.first_sequence[entry] + sequence
        ) * self.stride % self.sequences, offset
