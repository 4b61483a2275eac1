"""NumPy utilities for vectorized processing of text batches inside a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)

# Values per chunk. Bounds memory on long texts for operations that need tens of bytes per value.
_PART_SIZE = 2**18


class Ragged(NamedTuple):
    """A ragged array stored as flat values. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def row_count(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return repeat_indices(self.sizes)

    def row_of(self, places: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, places, "right") - 1

    def parts(
        self, rows: np.ndarray, starts: np.ndarray | int, sizes: np.ndarray
    ) -> "Ragged":
        """Slice each of the given rows, taking `sizes` values from offset `starts`."""
        return Ragged(
            self.values[concat_ranges(self.bounds[rows] + starts, sizes)],
            sizes_to_offsets(sizes),
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index."""
        return self.parts(rows, 0, self.sizes[rows])

    def between(self, start: int, end: int) -> "Ragged":
        """Clip every row to `values[start:end]`. Rows outside that range become empty."""
        return Ragged(self.values[start:end], np.clip(self.bounds, start, end) - start)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), to_signed(self.values)
        )


def ragged_from_bytes(texts: pa.Array) -> Ragged:
    """Convert an Arrow string or binary array to rows of bytes. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def ragged_from_lists(lists: pa.Array) -> Ragged:
    """Convert an Arrow array of numeric lists to a ragged array."""
    return Ragged(
        numbers(lists.flatten()),
        sizes_to_offsets(numbers(lists.value_lengths().fill_null(0))),
    )


def numbers(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array without nulls to NumPy."""
    return column.to_numpy(zero_copy_only=False)


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64 to match Spark's bigint. Other dtypes are unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_indices(sizes: np.ndarray) -> np.ndarray:
    """Repeat each index `i` `sizes[i]` times: `[2, 0, 1]` gives `[0, 0, 2]`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, starting with 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans into chunks of at most `max_length`. Empty spans are dropped."""
    chunk_counts = -((starts - ends) // max_length)
    chunk_starts = np.repeat(starts, chunk_counts) + max_length * concat_ranges(
        0, chunk_counts
    )
    return chunk_starts, np.minimum(
        chunk_starts + max_length, np.repeat(ends, chunk_counts)
    )


def iter_chunk_bounds(size: int) -> Iterator[tuple[int, int]]:
    """Iterate over the `(start, end)` chunk bounds for `size` values. Yields at least one chunk."""
    return pairwise([0, *range(_PART_SIZE, size, _PART_SIZE), size])


def concat_columns(chunks: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Concatenate per-chunk results into one array per column."""
    return [np.concatenate(column) for column in zip(*chunks)]


def row_histograms(
    rows: np.ndarray, bins: np.ndarray, row_count: int, bin_count: int
) -> np.ndarray:
    """Count the occurrences of each bin in each row."""
    counts = np.bincount(rows * bin_count + bins, minlength=row_count * bin_count)
    return counts.reshape(row_count, bin_count)


def count_at_first_occurrence(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each hash's per-row count at its first occurrence in the row, and 0 at later ones."""
    keys = hashes ^ rows.astype(np.uint64) * np.uint64(_HASH_BASE)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    counts = np.zeros(len(keys), np.int64)
    counts[np.minimum.reduceat(order, group_starts)] = np.diff(
        group_starts, append=len(keys)
    )
    return counts


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the `np.minimum` or `np.maximum` of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent polynomial hash of `values[start:end]` for each span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_HASH_BASE, len(prefix_sums))[1:] * values, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_HASH_BASE, len(prefix_sums)
    )[starts]


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling hash of each sliding window of `window_size` values."""
    return span_hashes(
        values, slice(max(len(values) - window_size + 1, 0)), slice(window_size, None)
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base`, using an outer product as cumprod is slow."""
    block_size = int(count**0.5) + 1
    factors = np.array([[pow(base, block_size, 2**64)], [base]], np.uint64).repeat(
        block_size, axis=1
    )
    factors[:, 0] = 1
    return np.multiply.outer(*np.cumprod(factors, axis=1)).ravel()[:count]
