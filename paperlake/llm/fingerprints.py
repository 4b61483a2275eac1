"""Locality-sensitive text fingerprints, based on TLSH (Oliver et al., 2013).

Each sliding window of five bytes yields six triplets, which are hashed into 256 buckets and
counted. The fingerprint stores two bits per bucket: the quartile of its count. A three-byte header
holds the logarithm of the text length and the quartile ratios.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, unhex

from paperlake.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    ragged_from_bytes,
    splitmix64,
    iter_chunk_bounds,
)
from paperlake.llm.tasks import apply_arrow_udf

BUCKETS = 256
_HEADER_BYTES = 3

# A triplet is a byte plus two of the previous four. Each pattern hashes with its own odd multiplier.
_LOOKBACK_BYTES = 4
TRIPLETS = tuple(combinations(range(1, _LOOKBACK_BYTES + 1), 2))
MULTIPLIERS = splitmix64(np.arange(len(TRIPLETS))).astype(np.uint32) | np.uint32(1)

# Lengths are quantized to powers of this factor, and quartile ratios to sixteenths.
_LENGTH_STEP = 1.2
_RATIO_STEPS = 16

# Penalties for a bucket that differs by 0 to 3 quartiles, and a header byte by 0 to 8+ steps.
_BUCKET_COSTS = np.array([0, 1, 2, 6])
_HEADER_COSTS = np.array([0, 1, 12, 24, 36, 48, 60, 72, 84])

# Distances are capped at the expected total bucket penalty of two random fingerprints.
MAX_DISTANCE = BUCKETS * 13 // 8


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text as 134 hex digits, all zeros if it is null or empty.

    The result depends only on the text, at any length, so equal texts have equal fingerprints
    regardless of other rows or columns. A count on a quartile boundary goes to the lower quartile.
    """
    return lower(F.hex(apply_arrow_udf("binary", _digests, [text])))


def difference(left: Column | str, right: Column | str) -> Column:
    """From 0 for equal fingerprints to `MOST_DIFFERENCE`. Null if either is no fingerprint."""
    return apply_arrow_udf("int", _differences, [unhex(left), unhex(right)])


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the distance to a similarity: 1 for equal fingerprints and 0 for unrelated ones."""
    return 1 - difference(left, right) / MAX_DISTANCE


def _digests(texts: pa.Array) -> list[bytes]:
    data = ragged_from_bytes(texts)
    counts = _bucket_counts(data)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    body = codes.reshape(len(counts), -1, 4) @ np.array([64, 16, 4, 1])
    log_length = np.ceil(np.log1p(data.sizes) / np.log(_LENGTH_STEP))
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return [
        row.tobytes()
        for row in np.column_stack([log_length, ratios, body]).astype(np.uint8)
    ]


def _bucket_counts(texts: Ragged) -> np.ndarray:
    """Count triplets per bucket, left-padding with zeros so even the first byte ends six triplets."""
    # Padding gets its own rows, so triplets that end in it are counted separately and dropped.
    padded = Ragged(
        np.insert(texts.values, texts.bounds[:-1].repeat(_LOOKBACK_BYTES), 0),
        sizes_to_offsets(
            np.insert(texts.sizes, np.arange(texts.row_count), _LOOKBACK_BYTES)
        ),
    )
    counts = np.zeros(padded.row_count * BUCKETS, np.int64)
    for start, end in iter_chunk_bounds(len(padded.values) - _LOOKBACK_BYTES):
        chunk = padded.between(start, end + _LOOKBACK_BYTES)
        bucket_offsets = np.repeat(np.arange(0, len(counts), BUCKETS), chunk.sizes)[
            _LOOKBACK_BYTES:
        ]
        data = chunk.values.astype(np.uint32)
        lagged = [
            data[_LOOKBACK_BYTES - lag : len(data) - lag]
            for lag in range(_LOOKBACK_BYTES + 1)
        ]
        for (near_lag, far_lag), multiplier in zip(TRIPLETS, MULTIPLIERS):
            buckets = (
                lagged[0] | lagged[near_lag] << 8 | lagged[far_lag] << 16
            ) * multiplier >> 24
            counts += np.bincount(bucket_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[1::2]


def _differences(left: pa.Array, right: pa.Array) -> pa.Array:
    digest_size = _HEADER_BYTES + BUCKETS // 4
    is_valid = (ragged_from_bytes(left).sizes == digest_size) & (
        ragged_from_bytes(right).sizes == digest_size
    )
    left_bytes, right_bytes = (
        ragged_from_bytes(side.filter(is_valid))
        .values.reshape(-1, digest_size)
        .astype(np.int16)
        for side in (left, right)
    )
    header_diffs = np.abs(left_bytes - right_bytes)[:, :_HEADER_BYTES]
    costs = _HEADER_COSTS.take(header_diffs, mode="clip").sum(axis=1)
    for shift in (0, 2, 4, 6):
        bucket_diffs = np.abs((left_bytes >> shift & 3) - (right_bytes >> shift & 3))[
            :, _HEADER_BYTES:
        ]
        costs += _BUCKET_COSTS[bucket_diffs].sum(axis=1)
    distances = np.zeros(len(left), np.int32)
    distances[is_valid] = np.minimum(costs, MAX_DISTANCE)
    return pa.array(distances, mask=~is_valid)
