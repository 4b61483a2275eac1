"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element has a (weight, rank) plane with pseudorandom points ("darts") at a density of one per
unit area, positioned deterministically by hashing. A dart hits a set if its weight is below its
element's weight, and each signature coordinate is the lowest-ranked hit that hashes to it. Two sets
agree in a coordinate with a probability equal to their weighted Jaccard similarity.

The plane is divided into regions that double in size along both axes, and each region into cells of
area 1, so that only cells near the origin are visited. The cost per set is roughly its number of
elements plus `size * log(size)`, whereas plain MinHash costs their product.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from paperlake.llm.arrays import (
    Ragged,
    concat_columns,
    splitmix64,
    repeat_indices,
    iter_chunk_bounds,
    concat_ranges,
)

# Poisson(1) CDF scaled to the uint64 range, used to map a cell's hash to its dart count.
_POISSON_CDF = np.cumsum(
    [2**64 / math.e / math.factorial(n) for n in range(14)]
).astype("u8")


class WeightedSets(NamedTuple):
    """Non-empty sets of distinct hashed elements, one per row, with a positive weight per element."""

    elements: Ragged
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.elements.bounds[:-1])

    def take(self, rows: np.ndarray) -> "WeightedSets":
        """Return the sets at the given row indices."""
        weights = Ragged(self.weights, self.elements.bounds).take(rows).values
        return WeightedSets(self.elements.take(rows), weights)

    def parts(self) -> Iterator["WeightedSets"]:
        """Yield the elements in bounded-size chunks, each of which keeps a row for every set."""
        for start, end in iter_chunk_bounds(len(self.weights)):
            yield WeightedSets(
                self.elements.between(start, end), self.weights[start:end]
            )


def signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute `size` coordinates per set, retrying with more darts if any coordinate is empty."""
    result = np.zeros((sets.elements.row_count, size), np.uint64)
    pending = np.arange(len(result))
    target_hits = size * (math.log(size) + 2)
    while len(pending):
        rank_limits = target_hits / sets.totals()
        rows, ranks, darts = concat_columns(
            [_find_dart_hits(chunk, rank_limits) for chunk in sets.parts()]
        )
        slots = rows * size + (darts % size).astype(np.int64)
        min_ranks = np.full(len(pending) * size, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        min_hits = np.flatnonzero(ranks == min_ranks[slots])
        result[pending[rows[min_hits]], slots[min_hits] % size] = darts[min_hits]
        incomplete = np.flatnonzero(np.isinf(min_ranks).reshape(-1, size).any(axis=1))
        sets, pending, target_hits = (
            sets.take(incomplete),
            pending[incomplete],
            2 * target_hits,
        )
    return result


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact row-wise similarity: the sum of min weights over the sum of max weights."""
    rows = np.concatenate([left.elements.rows(), right.elements.rows()])
    weights = np.concatenate([left.weights, right.weights])
    keys = np.concatenate([left.elements.values, right.elements.values]) ^ splitmix64(
        rows
    )
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    first, second = order[matches], order[matches + 1]
    min_weights = np.minimum(weights[first], weights[second])
    intersection = np.bincount(rows[first], min_weights, left.elements.row_count)
    return intersection / (left.totals() + right.totals() - intersection)


def _find_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, rank and hash of each dart that hits a set below its rank limit."""
    rows = sets.elements.rows()
    weight_levels = _count_regions(sets.weights)
    rank_levels = _count_regions(rank_limits)[rows]
    element, weight_level, rank_level = _enumerate_grid_cells(
        weight_levels, rank_levels
    )

    # Region (v, r) starts at weight 2**v - 1 and rank 2**r - 1, and has 2**r by 2**v cells.
    width = np.ldexp(1.0, weight_level - rank_level)
    start_rank = np.ldexp(1.0, rank_level) - 1
    x_limits = (sets.weights[element] + 1 - np.ldexp(1.0, weight_level)) / width
    y_limits = (rank_limits[rows[element]] - start_rank) * width
    region_hashes = splitmix64(
        sets.elements.values[element] ^ (weight_level << 8 | rank_level).astype("u8")
    )
    region, cell_x, cell_y = _enumerate_grid_cells(
        np.minimum(np.ceil(x_limits).astype(np.int64), 1 << rank_level),
        np.minimum(np.ceil(y_limits).astype(np.int64), 1 << weight_level),
    )

    cell_hashes = splitmix64(
        region_hashes[region] ^ (cell_x << 32 | cell_y).astype("u8")
    )
    dart_counts = _POISSON_CDF.searchsorted(cell_hashes)
    cell = repeat_indices(dart_counts)
    darts = splitmix64(cell_hashes[cell] + concat_ranges(0, dart_counts).astype("u8"))
    region = region[cell]
    dart_x = cell_x[cell] + (darts >> 32).astype(np.uint32) / 2**32
    dart_y = cell_y[cell] + darts.astype(np.uint32) / 2**32
    hits = np.flatnonzero((dart_x < x_limits[region]) & (dart_y < y_limits[region]))
    region = region[hits]
    return (
        rows[element[region]],
        start_rank[region] + dart_y[hits] / width[region],
        splitmix64(darts[hits]),
    )


def _count_regions(limits: np.ndarray) -> np.ndarray:
    """Count the regions along an axis that start below each limit."""
    return np.ceil(np.log2(1 + limits)).astype(np.int64)


def _enumerate_grid_cells(
    widths: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the grid index, column and row of every cell in grids of the given dimensions."""
    grid_indices = repeat_indices(widths * heights)
    return grid_indices, *np.divmod(
        concat_ranges(0, widths * heights), heights[grid_indices]
    )
