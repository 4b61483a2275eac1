"""A Bloom filter over silver's keys that separates definite inserts from possible updates.

It is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table. A key hashes
to one block and sets one bit in each of the block's eight 64-bit lanes. The filter is built with
an aggregation and probed with a join, so it never has to fit on a single machine. It uses about
2.3 bytes per key and has a false positive rate of about 0.1%.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from paperlake.sinks.named_table import NamedTable

KEY_FILTER_TABLE = "silver_key_filter"

_KEYS_PER_BLOCK = 32
_LANES = range(8)


def build_key_filter(table: NamedTable, papers: DataFrame) -> None:
    """Overwrite `table` with a Bloom filter over `paper_id`, sized for the number of papers."""
    block_count = max(1, math.ceil(papers.count() / _KEYS_PER_BLOCK))
    blocks = papers.groupBy(_block_index(block_count).alias("block_no")).agg(
        *(bit_or(_lane_bit_mask(lane)).alias(f"lane_{lane}") for lane in _LANES)
    )
    table.overwrite(blocks.withColumn("block_count", lit(block_count).cast("bigint")))


def with_maybe_stored(table: NamedTable, candidates: DataFrame) -> DataFrame:
    """Add `maybe_stored` to rows with distinct `paper_id`. Only false positives are possible."""
    blocks = table.read()
    first_block = blocks.select("block_count").first()
    if first_block is None:
        return candidates.withColumn("maybe_stored", lit(False))
    bits_set = (
        col(f"lane_{lane}").bitwiseAND(_lane_bit_mask(lane)) != 0 for lane in _LANES
    )
    maybe_stored = coalesce(reduce(operator.and_, bits_set), lit(False))
    return (
        candidates.withColumn("block_no", _block_index(first_block.block_count))
        .join(blocks, "block_no", "left")
        .select(*candidates.columns, maybe_stored.alias("maybe_stored"))
    )


def _block_index(block_count: int) -> Column:
    return pmod(xxhash64("paper_id"), lit(block_count))


def _lane_bit_mask(lane: int) -> Column:
    """Return the lane's one-bit mask, chosen by six bits of a hash independent of the block's."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', paper_id), {6 * lane}) & 63))"
    )
