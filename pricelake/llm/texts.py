"""Batches of texts stored as a contiguous byte array for vectorised NumPy operations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeStringArray:
        buffers = pa.py_buffer(self.bounds), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def slices(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield consecutive slices of whole texts up to `max_bytes`. A longer text gets its own."""
        start = 0
        while start < len(self):
            max_stop = (
                np.searchsorted(self.bounds, self.bounds[start] + max_bytes, "right")
                - 1
            )
            stop = max(max_stop, start + 1)
            offsets = self.bounds[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = stop

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return segment_sums(mask, self.bounds)

    def runs(self, mask: np.ndarray) -> "Runs":
        """Return the maximal runs of bytes selected by `mask` within each text."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        last_indices = np.flatnonzero(is_boundary[1:] & mask)
        substrings = Texts(self.data[mask], sizes_to_offsets(last_indices + 1 - starts))
        return Runs(substrings, starts, np.searchsorted(starts, self.bounds))

    def words(self) -> "Runs":
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def code_points(self, positions: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts given by `text_ids`."""
        continuations = np.flatnonzero(~is_utf8_start_byte(self.data))
        text_starts = self.bounds[text_ids]
        extra_bytes = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - extra_bytes


@dataclass(frozen=True)
class Runs:
    """Substrings of a text batch, such as words, with byte positions and per-text offsets."""

    pieces: Texts
    starts: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the substrings, returning the distinct values and indices into them."""
        encoded = self.pieces.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
