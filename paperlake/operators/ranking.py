"""Select the top rows of each group, with a map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold.
MAX_TOP_N = 1_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to `MAX_TOP_N`, Spark applies the limit in every map task first, so even a huge
    group shuffles only `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the maximum `order` for each key, plus any per-key `aggregates`."""
    return _select_row_per_key(max_by, df, keys, order, aggregates)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the minimum `order` for each key, plus any per-key `aggregates`."""
    return _select_row_per_key(min_by, df, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_winner")
    extra_aggregates = [column.alias(name) for name, column in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *extra_aggregates)
        .select(*keys, "_winner.*", *aggregates)
    )
