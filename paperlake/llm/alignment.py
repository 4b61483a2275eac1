"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from paperlake.llm.arrays import Ragged, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start offset into this many low bits, with the score above them.
_START_BITS = 32


class Alignments(NamedTuple):
    """The best `score` for each pair and the matching word range `[start, end)` in the passage."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align_passages(passages: Ragged, items: Ragged) -> Alignments:
    """Align each passage with the item in the same row. Pairs are bucketed by length and padded."""
    bucket_ids = np.frexp(passages.sizes)[1] * 64 + np.frexp(items.sizes)[1]
    results = np.zeros((3, passages.row_count), np.int64)
    for bucket_id in np.unique(bucket_ids):
        pair_indices = np.flatnonzero(bucket_ids == bucket_id)
        padded = _pad_sequences(passages.take(pair_indices), 0), _pad_sequences(
            items.take(pair_indices), -1
        )
        results[:, pair_indices] = _align_padded(*padded)
    return Alignments(*results)


def _pad_sequences(sequences: Ragged, pad_value: int) -> np.ndarray:
    padded = np.full((sequences.row_count, sequences.sizes.max()), pad_value, np.int64)
    padded[sequences.rows(), concat_ranges(0, sequences.sizes)] = sequences.values
    return padded


def _align_padded(passages: np.ndarray, items: np.ndarray) -> Alignments:
    """Fill the scoring matrices one item word at a time, using a cumulative max for in-row gaps."""
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    initial_cells = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_cells * gap
    cells = np.tile(initial_cells, (len(passages), 1))
    best = cells.copy()
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        cells = np.maximum(cells + gap, initial_cells)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    return Alignments(
        *np.divmod(best.max(axis=1), 1 << _START_BITS), best.argmax(axis=1)
    )
