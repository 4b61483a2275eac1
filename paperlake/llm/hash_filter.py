"""A bounded-size Bloom filter that lets tasks skip rows a join would drop anyway."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

_BITS_PER_HASH = 4_096
# Cap the filter at 16 MB. Adding more hashes only raises the false positive rate.
_MAX_BITS = 2**27
# Each hash sets two bits, whose indices are read from the hash at these bit offsets.
_SHIFTS = (10, 37)


class BloomFilter(NamedTuple):
    """A Bloom filter over hashes, with no false negatives and few false positives."""

    bits: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_index = (
                hashes[indices].view(np.int64) >> shift & len(self.bits) * 64 - 1
            )
            indices = indices[
                (self.bits[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)
            ]
        return indices


def build_bloom_filter(df: DataFrame, column: str, row_count: int) -> BloomFilter:
    """Build a Bloom filter from a bigint column, sized for about `row_count` values."""
    num_bits = min(
        1 << (max(row_count, 1) * _BITS_PER_HASH - 1).bit_length(), _MAX_BITS
    )
    bit_indices = array(
        *(shiftright(column, shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS)
    )
    word_indices, masks = (
        df.select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[word_indices.to_numpy()] = masks.to_numpy()
    return BloomFilter(bitset)
