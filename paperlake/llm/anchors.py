"""Minimizer-based bucketing of text windows, so that identical windows share a bucket.

The *anchor* (minimizer) of a byte window is the minimum hash of its k-grams. Identical windows
have the same anchor. Adjacent windows usually do too, so a single row represents a whole *segment*
of consecutive windows.
"""

from typing import NamedTuple

import numpy as np

from paperlake.llm.arrays import (
    Ragged,
    split_spans,
    concat_columns,
    repeat_indices,
    iter_chunk_bounds,
    concat_ranges,
    run_starts,
    sliding_extreme,
    window_hashes,
)

# Sentinel context: a duplicate span may start in this segment, regardless of the anchor's other
# contexts.
OPEN_CONTEXT = 0


class Segments(NamedTuple):
    """Runs of windows that share an anchor, with start offsets in `[start, end)` of text `row`.

    `uses` counts the occurrences of the anchor's k-gram in the segment. `context` hashes the text
    from the byte before the segment up to that k-gram. If all segments of an anchor have the same
    context, identical windows in them are also preceded by the same byte.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray
    context: np.ndarray


def segment_texts(texts: Ragged, window_size: int, num_kgrams: int) -> Segments:
    """Split texts into segments, selecting each window's anchor from its `num_kgrams` k-grams.

    A segment has at most `num_kgrams` windows, and `num_kgrams` must not exceed half of
    `window_size`. Long texts are processed in chunks, and segments never cross a chunk boundary.
    """

    def segment_chunk(chunk_start: int, chunk_end: int) -> Segments:
        segments = _compute_segments(
            texts.between(chunk_start, chunk_end + window_size - 1),
            window_size,
            num_kgrams,
        )
        offsets = np.maximum(chunk_start - texts.bounds[segments.row], 0)
        return segments._replace(
            start=segments.start + offsets, end=segments.end + offsets
        )

    chunk_bounds = iter_chunk_bounds(len(texts.values) - window_size + 1)
    return Segments(*concat_columns(segment_chunk(*bounds) for bounds in chunk_bounds))


def _compute_segments(texts: Ragged, window_size: int, num_kgrams: int) -> Segments:
    hashes = window_hashes(texts.values, window_size - num_kgrams + 1)
    minimizers = sliding_extreme(np.minimum, hashes, num_kgrams)
    text_starts = texts.bounds[:-1]
    text_ends = texts.bounds[1:] - window_size + 1

    starts = np.union1d(run_starts(minimizers), text_starts[text_starts < text_ends])
    ends = np.minimum(
        np.append(starts, len(minimizers))[1:], text_ends[texts.row_of(starts)]
    )
    starts, ends = split_spans(starts[starts < ends], ends[starts < ends], num_kgrams)
    rows = texts.row_of(starts)
    anchors = minimizers[starts]

    max_anchors = sliding_extreme(
        np.maximum, np.pad(minimizers, num_kgrams - 1), num_kgrams
    )
    anchor_positions = np.flatnonzero(hashes == max_anchors[: len(hashes)])
    lo, hi = np.searchsorted(anchor_positions, [starts, ends + num_kgrams - 1])
    segment_ids = repeat_indices(hi - lo)
    positions = anchor_positions[concat_ranges(lo, hi - lo)]
    matches_anchor = hashes[positions] == anchors[segment_ids]
    anchor_counts = np.bincount(segment_ids[matches_anchor], minlength=len(starts))
    offsets = (
        positions[matches_anchor][run_starts(segment_ids[matches_anchor])] - starts
    )

    contexts = hashes[starts - 1] + offsets.astype(np.uint64)
    row_starts = text_starts[rows]
    contexts[(anchor_counts > 1) | (starts == row_starts)] = OPEN_CONTEXT
    return Segments(
        rows, starts - row_starts, ends - row_starts, anchors, anchor_counts, contexts
    )
