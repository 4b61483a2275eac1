"""Passage-level deduplication using content-defined chunking.

A rolling gear hash, `hash = (hash << 1) + GEAR[byte]`, is computed over the bytes, and a chunk ends
wherever the hash is a strict local minimum within `radius` bytes. Boundaries depend only on nearby
bytes, so an insertion shifts later boundaries along with their text and changes only the chunks it
touches. Local minima space boundaries more evenly than a bit mask does (Bjørner, Blass and
Gurevich, 2010), so even a 50-word passage contains some complete chunks.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lower, lpad

from paperlake.llm.arrays import (
    Ragged,
    ragged_from_bytes,
    split_spans,
    splitmix64,
    sliding_extreme,
    count_at_first_occurrence,
)
from paperlake.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    original_id,
)
from paperlake.llm.spans import merge_spans, remove_spans
from paperlake.llm.tasks import Columns, map_pieces
from paperlake.operators.skew import with_group_aggregates
from paperlake.workspace import stage_and_clean_up

# A pseudorandom value for each byte value. The 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16

# Maximum chunk size as a multiple of the radius. Forces a split in text with no local minimum,
# such as a single repeated byte.
_MAX_CHUNK_RADII = 12

# Store the 128-bit digest as two bigints, which Spark groups much faster than a binary column.
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def chunk_documents(documents: DataFrame, radius: int = 20) -> DataFrame:
    """Return one row per chunk, with `doc_id`, byte offsets `start` and `end`, and a hex `digest`.

    Chunks average `2 * radius + 1` bytes and never split a character. Empty texts have no chunks.
    """
    digest = concat(
        *(lpad(lower(F.hex(col_name)), 16, "0") for col_name in _DIGEST_COLUMNS)
    )
    chunks_df = _compute_chunks(documents, radius)
    return chunks_df.select(
        original_id().alias("doc_id"), "start", "end", digest.alias("digest")
    )


def remove_repeated_chunks(
    documents: DataFrame, radius: int = 20, min_run_bytes: int = 128
) -> DataFrame:
    """Remove chunks that occur earlier in the same document or in a document with a lower ID.

    The first occurrence of a chunk is always kept. Runs of duplicate chunks shorter than
    `min_run_bytes` are also kept, since they are just common phrases. Null IDs sort last. Rows
    that share an ID, such as duplicate rows, are not deduplicated against each other.

    Null and empty texts are unchanged, and long texts are not truncated. Extra columns are
    preserved unless their names collide with an output column; see `remove_spans` for the output
    schema. Empty input produces empty output.
    """

    def find_duplicate_spans() -> DataFrame:
        chunks_df = _compute_chunks(documents, radius)
        repeated_df = with_group_aggregates(
            chunks_df,
            _DIGEST_COLUMNS,
            [*DOCUMENT_KEY, "start"],
            least_size=2,
            first_id=F.min("id"),
        )
        duplicates_df = repeated_df.filter(
            "first_id IS NOT NULL AND (id > first_id OR seen_in_text)"
        )
        return merge_spans(duplicates_df, min_run_bytes)

    return remove_spans(
        documents, stage_and_clean_up(documents.sparkSession, find_duplicate_spans).rows
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at each byte. Each iteration doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < _GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _compute_chunks(documents: DataFrame, radius: int) -> DataFrame:
    if radius < 1:
        raise ValueError("radius must be at least 1")
    span_fields = "start int, end int, seen_in_text boolean"
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, {span_fields}, digest_high bigint, digest_low bigint"
    )
    return map_pieces(select_keyed_texts(documents), schema, _list_chunks, radius)


def _list_chunks(documents: pa.RecordBatch, radius: int) -> Columns:
    texts = ragged_from_bytes(documents["text"])
    starts = _find_chunk_starts(texts, radius)
    ends = np.append(starts, len(texts.values))[1:]
    rows = texts.row_of(starts)
    data = texts.values.tobytes()
    hash_fn = xxhash.xxh3_128_digest
    digests = b"".join(
        [hash_fn(data[start:end]) for start, end in zip(starts.tolist(), ends.tolist())]
    )
    high, low = (
        np.frombuffer(digests, ">u8").reshape(-1, 2).T.astype(np.uint64, order="C")
    )
    return {name: documents[name].take(rows) for name in DOCUMENT_KEY} | {
        "start": starts - texts.bounds[rows],
        "end": ends - texts.bounds[rows],
        "seen_in_text": count_at_first_occurrence(low, rows) == 0,
        "digest_high": high,
        "digest_low": low,
    }


def _find_chunk_starts(texts: Ragged, radius: int) -> np.ndarray:
    hashes = gear_hashes(texts.values)
    window_mins = sliding_extreme(np.minimum, hashes, radius)
    neighbor_mins = np.minimum(window_mins[: -radius - 1], window_mins[radius + 1 :])
    cut_points = np.flatnonzero(hashes[radius:-radius] < neighbor_mins) + radius + 1

    # Drop cut points near either end of a text, where they depend on adjacent texts in the batch.
    rows = texts.row_of(cut_points)
    is_interior = (cut_points >= texts.bounds[rows] + _GEAR_WINDOW_BYTES + radius) & (
        cut_points <= texts.bounds[rows + 1] - radius
    )
    boundaries = np.union1d(cut_points[is_interior], texts.bounds)
    starts, _ = split_spans(boundaries[:-1], boundaries[1:], _MAX_CHUNK_RADII * radius)

    row_starts = texts.bounds[texts.row_of(starts)]
    for _ in range(3):
        starts -= (texts.values[starts] & 0xC0 == 0x80) & (starts > row_starts)
    return np.unique(starts)
