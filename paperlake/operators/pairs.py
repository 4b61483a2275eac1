"""Aggregate over co-occurring pairs of set members, for jobs whose output is the pairs themselves."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

_TILE_SIZE = 64


def aggregate_pairs(
    df: DataFrame, members_col: str, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per pair `first` < `second`, aggregating the named columns over its sets.

    `members_col` is an array of distinct values, and each aggregate function must be `F.sum`,
    `F.min` or `F.max`. Sets are first split into tiles of at most 64 by 64 members, and identical
    tiles are pre-aggregated. A set that occurs a million times is therefore exploded only once,
    and a very large set is spread across many tasks.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    member_count = array_size("_members")
    row_members = F.slice("_members", "_row", _TILE_SIZE)
    column_members = when(
        col("_column") > col("_row"), F.slice("_members", "_column", _TILE_SIZE)
    )
    tiles = (
        df.select(sort_array(members_col).alias("_members"), *agg_funcs)
        .withColumn(
            "_row",
            explode(
                when(member_count > 1, sequence(lit(1), member_count, lit(_TILE_SIZE)))
            ),
        )
        .withColumn("_column", explode(sequence("_row", member_count, lit(_TILE_SIZE))))
        .groupBy(row_members.alias("_firsts"), column_members.alias("_seconds"))
        .agg(*aggregates)
    )
    # Diagonal tiles have a null `_seconds`, so each member pairs with the later members of `_firsts`.
    later_in_tile = F.slice("_firsts", col("_index") + 2, _TILE_SIZE)
    return (
        tiles.select("*", posexplode("_firsts").alias("_index", "first"))
        .withColumn("second", explode(coalesce("_seconds", later_in_tile)))
        .groupBy("first", "second")
        .agg(*aggregates)
    )
