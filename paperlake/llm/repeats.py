"""Find exact repeats of at least `min_bytes` bytes using a bucketed suffix array.

Suffixes that share a prefix of `min_bytes` bytes have the same anchor (see `anchors`), so no LCP
interval of that depth spans two anchors, and each anchor's partition of the suffix array can be
built and scanned independently. Only partitions that can contain a maximal repeat are built:

1. Count the anchors. One that occurs once can't be in a repeat. One whose occurrences are preceded
   by different bytes is a *boundary* (flagged `opens`): a maximal repeat can only start there.
2. From each boundary, extract the *region* of text that extends as far as the anchors repeat.
3. Deduplicate identical regions into one *variant* with a count. An anchor that still has too many
   variants is split using longer anchors, if necessary down to single windows, which have one
   variant each.
4. Sort and scan each anchor's suffixes (see `suffix_array`), comparing the actual bytes.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    md5,
    octet_length,
    sort_array,
    struct,
    unhex,
)

from paperlake.llm.anchors import OPEN_CONTEXT, segment_texts
from paperlake.llm.arrays import (
    Ragged,
    ragged_from_bytes,
    numbers,
    repeat_indices,
    concat_ranges,
    run_starts,
    window_hashes,
)
from paperlake.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    original_id,
)
from paperlake.llm.spans import merge_spans, remove_spans
from paperlake.llm.suffix_array import LEFT_DIVERSE, iter_maximal_repeats
from paperlake.llm.tasks import Columns, map_pieces
from paperlake.operators.skew import lookup, with_group_aggregates
from paperlake.workspace import Staged, stage_and_clean_up

# A repeat may start in the first `heads` bytes of a region. `before` is the byte preceding it.
_CONTENT_COLUMNS = ("anchor", "before", "heads", "bytes")
_REGION_SCHEMA = (
    "start int, copies bigint, anchor bigint, before int, heads int, bytes binary"
)

# Each time a bucket is split, the number of anchor candidates per window shrinks by this factor.
_SPLIT_FACTOR = 8
# One in this many anchors is forced to be a boundary, so regions can end there and stay short.
_FORCED_OPENING_EVERY = 251


def find_maximal_repeats(
    documents: DataFrame, min_bytes: int = 200, bucket_size: int = 1_000
) -> DataFrame:
    """Return all occurrences of all maximal repeats: `repeat_id`, `length`, `doc_id` and `start`.

    Texts are treated as UTF-8 bytes, offsets are 0-based, and `repeat_id` is a digest of the
    repeat's bytes. Repeats don't span documents, but may overlap within one. Duplicate rows count
    as ordinary copies, and null or too-short texts have no repeats. Text that occurs at least
    `bucket_size` times is reported as a chain of overlapping parts, so no single task gets all
    of it.

    Nested repeats can make the output far larger than the corpus. `remove_repeats` avoids this.
    """
    occurrences = stage_and_clean_up(
        documents.sparkSession,
        lambda: _find_occurrences(documents, min_bytes, bucket_size, nested=True),
    )
    return occurrences.rows.select(
        "repeat_id", "length", original_id().alias("doc_id"), "start"
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, bucket_size: int = 1_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere.

    All occurrences are removed, so no tie-breaking is needed, and duplicate texts or rows of at
    least that length become empty. Null, empty and shorter texts are unchanged, and long texts are
    searched in full. Ids may be null or non-unique. Extra columns are preserved unless their names
    collide with an output column (see `remove_spans`). Empty input produces empty output.

    The cost is linear in the corpus size: a repeat is only extended until the next one starts, and
    occurrences nested in others are skipped. `bucket_size` doesn't affect the result.
    """

    def find_repeated_spans() -> DataFrame:
        occurrences = _find_occurrences(documents, min_bytes, bucket_size, nested=False)
        return merge_spans(occurrences.withColumn("end", col("start") + col("length")))

    return remove_spans(
        documents, stage_and_clean_up(documents.sparkSession, find_repeated_spans).rows
    )


def _find_occurrences(
    documents: DataFrame, window: int, bucket_size: int, nested: bool
) -> DataFrame:
    if window < 2 or bucket_size < 2:
        raise ValueError("min_bytes and bucket_size must be at least 2")
    texts = select_keyed_texts(documents).filter(octet_length("text") >= window)
    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, end int, anchor bigint, context bigint"
    candidates = _find_candidate_segments(
        map_pieces(texts, schema, _list_segments, window), bucket_size
    )
    candidate_texts = texts.join(
        Staged(candidates).rows, list(DOCUMENT_KEY)
    ).withColumn("marks", sort_array("marks"))
    schema = f"{DOCUMENT_KEY_SCHEMA}, {_REGION_SCHEMA}"
    regions = map_pieces(candidate_texts, schema, _cut_stretches, window, nested)
    return _find_repeats_in_regions(
        regions, DOCUMENT_KEY, window, window // 2, bucket_size, nested
    )


def _find_candidate_segments(segments: DataFrame, bucket_size: int) -> DataFrame:
    """Collect each text's segments whose anchor occurs more than once into `marks`."""
    is_boundary = (
        (F.min("context") != F.max("context"))
        | (F.min("context") == OPEN_CONTEXT)
        | (col("anchor") % _FORCED_OPENING_EVERY == 0)
    )
    flags = {"opens": is_boundary, "is_crowded": count("*") >= bucket_size}
    return (
        with_group_aggregates(
            segments, ["anchor"], [*DOCUMENT_KEY, "start"], least_size=2, **flags
        )
        .filter("opens IS NOT NULL")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end", "anchor", *flags)).alias("marks"))
    )


def _find_repeats_in_regions(
    regions: DataFrame,
    text_key: tuple[str, ...],
    window: int,
    choices: int,
    bucket_size: int,
    nested: bool,
) -> DataFrame:
    """Find the repeats in `regions`, with `start` relative to the text identified by `text_key`."""
    digest = md5(concat_ws(" ", "before", "heads", md5("bytes")))
    regions = Staged(regions.withColumn("variant", unhex(digest))).rows
    variant_counts = regions.groupBy("anchor").agg(
        count_distinct("variant").alias("size")
    )
    hot_anchors = Staged(
        variant_counts.filter(col("size") >= bucket_size).select("anchor")
    )

    def aggregate_variants(join_type: str) -> DataFrame:
        filtered = lookup(
            regions,
            hot_anchors.rows,
            ["anchor"],
            text_key,
            join_type,
            hot_anchors.row_count,
        )
        return filtered.groupBy("variant", *_CONTENT_COLUMNS).agg(
            F.sum("copies").alias("copies")
        )

    schema = "variant binary, offset int, length int, repeat_id binary"
    repeats = map_pieces(
        aggregate_variants("left_anti"),
        schema,
        _scan,
        window,
        nested,
        grouped_by="anchor",
    )
    if hot_anchors.row_count:
        reduced_choices = max(choices // _SPLIT_FACTOR, 1)
        schema = f"parent binary, {_REGION_SCHEMA}"
        subregions = map_pieces(
            aggregate_variants("left_semi"),
            schema,
            _split_stretches,
            window,
            reduced_choices,
        )
        hot_repeats = _find_repeats_in_regions(
            subregions, ("parent",), window, reduced_choices, bucket_size, nested
        )
        repeats = repeats.union(hot_repeats)

    locations = regions.select(*text_key, "start", "variant")
    occurrences = lookup(
        locations, Staged(repeats).rows, ["variant"], [*text_key, "start"]
    )
    start = (col("start") + col("offset")).alias("start")
    return occurrences.select(*text_key, start, "length", "repeat_id")


def _list_segments(texts: pa.RecordBatch, window: int) -> Columns:
    """List each text's segments.

    A segment that contains its anchor more than once repeats within itself, so it is emitted twice.
    """
    segments = segment_texts(ragged_from_bytes(texts["text"]), window, window // 2)
    indices = repeat_indices(np.minimum(segments.uses, 2))
    keys = {name: texts[name].take(segments.row[indices]) for name in DOCUMENT_KEY}
    return keys | {name: values[indices] for name, values in segments._asdict().items()}


def _cut_stretches(batch: pa.RecordBatch, window: int, nested: bool) -> Columns:
    """Merge each text's repeated segments into regions. Segments of hot anchors are not merged."""
    texts = ragged_from_bytes(batch["text"])
    rows = repeat_indices(numbers(batch["marks"].value_lengths()))
    start, end, anchor, is_boundary, is_hot = map(
        numbers, batch["marks"].flatten().flatten()
    )
    text_offsets = texts.bounds[rows]

    continues_run = (
        (start + text_offsets == np.roll(end + text_offsets, 1))
        & ~is_hot
        & ~np.roll(is_hot, 1)
    )
    if not nested:
        continues_run &= ~is_boundary
    run_ends = (end + text_offsets)[~np.roll(continues_run, -1)][
        np.cumsum(~continues_run) - 1
    ]
    first_idx = np.flatnonzero(is_boundary | ~continues_run)
    positions = (start + text_offsets)[first_idx]
    return {name: batch[name].take(rows[first_idx]) for name in DOCUMENT_KEY} | {
        "start": start[first_idx],
        "copies": np.ones(len(first_idx), np.int64),
        "anchor": anchor[first_idx],
        "before": np.where(
            continues_run[first_idx],
            texts.values[positions - 1].astype(np.int32),
            LEFT_DIVERSE,
        ),
        "heads": (end - start)[first_idx],
        "bytes": _slice_bytes(texts, positions, run_ends[first_idx] + window - 1),
    }


def _split_stretches(variants: pa.RecordBatch, window: int, choices: int) -> Columns:
    texts = ragged_from_bytes(variants["bytes"])
    segments = segment_texts(texts, window, choices)
    text_offsets = texts.bounds[segments.row]
    return {
        "parent": variants["variant"].take(segments.row),
        "start": segments.start,
        "copies": variants["copies"].take(segments.row),
        "anchor": segments.anchor,
        "before": np.full(len(text_offsets), LEFT_DIVERSE),
        "heads": segments.end - segments.start,
        "bytes": _slice_bytes(
            texts,
            text_offsets + segments.start,
            text_offsets + segments.end + window - 1,
        ),
    }


def _scan(variants: pa.RecordBatch, window: int, nested: bool) -> Columns:
    """Find the occurrences of maximal repeats in the variants of a batch of anchors."""
    texts = ragged_from_bytes(variants["bytes"])
    positions, prev_bytes = _suffix_starts(variants, texts, window)
    suffixes = _slice_bytes(texts, positions, texts.bounds[texts.row_of(positions) + 1])
    repeats = list(iter_maximal_repeats(suffixes, prev_bytes.tolist(), window))

    repeat_idx = repeat_indices(
        np.array([len(repeat.suffixes) for repeat in repeats], np.int64)
    )
    suffix_idx = np.array(
        [index for repeat in repeats for index in repeat.suffixes], np.int64
    )
    start, length = (
        positions[suffix_idx],
        np.array([repeat.length for repeat in repeats], np.int64)[repeat_idx],
    )
    order = np.lexsort((-length, start))
    if nested:
        keep_idx = order[run_starts(start[order], length[order])]
    else:
        keep_idx = order[run_starts(np.maximum.accumulate((start + length)[order]))]
    start, length, rows = (
        start[keep_idx],
        length[keep_idx],
        texts.row_of(start[keep_idx]),
    )
    return {
        "variant": variants["variant"].take(rows),
        "offset": start - texts.bounds[rows],
        "length": length,
        "repeat_id": [
            hashlib.md5(text).digest()
            for text in _slice_bytes(texts, start, start + length)
        ],
    }


def _suffix_starts(
    variants: pa.RecordBatch, texts: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the candidate suffixes, and the byte preceding each.

    Suffixes with multiple copies are emitted twice. If a window is unique, or always preceded by
    the same byte, all LCP intervals below it are pruned.
    """
    start_counts = numbers(variants["heads"])
    positions = concat_ranges(texts.bounds[:-1], start_counts)
    prev_bytes = texts.values[positions - 1].astype(np.int32)
    prev_bytes[np.cumsum(start_counts) - start_counts] = numbers(variants["before"])
    copies = np.repeat(np.minimum(numbers(variants["copies"]), 2), start_counts)

    hashes = window_hashes(texts.values, window)[positions]
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    min_prev, max_prev = (
        ufunc.reduceat(prev_bytes[order], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_left_diverse = (min_prev != max_prev) | (min_prev == LEFT_DIVERSE)
    is_candidate = is_left_diverse & (np.add.reduceat(copies[order], group_starts) > 1)
    candidates = order[
        np.repeat(is_candidate, np.diff(group_starts, append=len(order)))
    ]
    candidates = np.repeat(candidates, copies[candidates])
    return positions[candidates], prev_bytes[candidates]


def _slice_bytes(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = texts.values.tobytes()
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
