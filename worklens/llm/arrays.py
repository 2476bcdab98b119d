"""NumPy and Arrow helpers for processing data within a single Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in blocks of this size so that temporary arrays fit in the CPU cache.
BLOCK_BYTES = 2**18

# The Fibonacci hashing constant: 2**64 divided by the golden ratio. Odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COMPARE_BATCH_SIZE = 512


class Lists(NamedTuple):
    """A ragged array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the lists."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at the given indices, in that order."""
        sizes = self.sizes[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 becomes int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def lists_from_arrow(column: pa.Array | pa.ChunkedArray) -> Lists:
    """Convert an Arrow column of numeric lists to ``Lists``. The column must not contain nulls."""
    sizes = pc.list_value_length(column).to_numpy()
    return Lists(pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes))


def bytes_from_arrow(column: pa.Array) -> Lists:
    """Return a zero-copy view of the bytes in a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Lists(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def slice_by_bytes(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a column into slices of at most ``block_bytes``, not counting each slice's last row."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(is_run_start(byte_offsets // block_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], block_bytes)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit hashes with the SplitMix64 finaliser."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class RollingHasher:
    """Computes polynomial hashes of arbitrary spans of a sequence from a single prefix sum."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each ``symbols[start:end]``. Trailing zeros do not affect the hash."""
        size = len(symbols)
        if size > len(self._powers):
            self._powers = np.full(2 * size, HASH_MULTIPLIER).cumprod()
            self._inverses = np.full(
                2 * size, pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(symbols * self._powers[:size], out=prefix_sums[1:])
        return mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        )


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, capped at its ``limit``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limit > 0)
    n_compared = 0
    while len(active):
        width = max(_COMPARE_BATCH_SIZE // len(active), 1)
        offsets = np.arange(n_compared, n_compared + width)[:, None]
        lhs, rhs = (
            symbols.take(starts[active] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_compared += width
        n_matched = np.where(lhs == rhs, n_compared, offsets).min(axis=0)
        lengths[active] = n_matched
        active = active[(n_matched == n_compared) & (limit[active] > n_compared)]
    return np.minimum(lengths, np.maximum(limit, 0))
