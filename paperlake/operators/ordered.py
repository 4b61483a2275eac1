"""Skew-safe running aggregates over the ordered rows of each key.

A regular window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
ordered slices. The window runs on all slices in parallel, and the results are then combined with a
small table of the other slices' totals. Without hot keys, the plan is a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from paperlake.operators.ranking import MAX_TOP_N, top_n_per_group
from paperlake.operators.skew import HotKeys, broadcast_if_small, get_salt_count
from paperlake.workspace import materialize

# Maps each aggregate kind to (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, min or max of a value over the preceding or following rows; null if there are none."""

    kind: str
    value: Column
    looks_ahead: bool

    def total(self) -> Column:
        """Return the aggregate over a whole slice."""
        return _AGGREGATES[self.kind][0](self.value)

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate of `value` as a window expression."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        aggregate = _AGGREGATES[self.kind][0](value)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        return _AGGREGATES[self.kind][1](left, right)


def before(kind: str, value: Column) -> RunningAggregate:
    """Define a running 'sum', 'min' or 'max' of `value` over the key's preceding rows."""
    return RunningAggregate(kind, value, looks_ahead=False)


def after(kind: str, value: Column) -> RunningAggregate:
    """Define a running 'sum', 'min' or 'max' of `value` over the key's following rows."""
    return RunningAggregate(kind, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, such as `earlier=before("sum", F.col("size"))`.

    Keys must not be null, and `order` must be unique within each key. Passing `row_count` lets
    small inputs skip hot key detection.
    """
    hot_keys = HotKeys.find(rows, keys, row_count)
    if not hot_keys:
        return rows.withColumns(
            {name: agg.over(agg.value, keys, order) for name, agg in columns.items()}
        )

    slice_count = get_salt_count(rows.sparkSession)
    slice_keys = [*keys, "_slice"]
    # Range boundaries are sampled, so materialize to ensure that both uses see the same slices.
    hot_rows = materialize(
        rows.filter(hot_keys.is_hot())
        .repartitionByRange(slice_count, *keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    slice_totals = hot_rows.groupBy(*slice_keys).agg(
        *(agg.total().alias(name) for name, agg in columns.items())
    )
    running_totals = struct(
        *(
            agg.over(col(name), keys, ["_slice"]).alias(name)
            for name, agg in columns.items()
        )
    )
    slice_offsets = slice_totals.select(*slice_keys, running_totals.alias("_others"))
    return (
        hot_rows.unionByName(
            rows.filter(~hot_keys.is_hot()).withColumn("_slice", lit(0))
        )
        .withColumns(
            {
                name: agg.over(agg.value, slice_keys, order)
                for name, agg in columns.items()
            }
        )
        .join(
            broadcast_if_small(slice_offsets, slice_count + len(hot_keys.hashes)),
            slice_keys,
            "left",
        )
        .withColumns(
            {
                name: agg.combine(col(name), col("_others")[name])
                for name, agg in columns.items()
            }
        )
        .select(*rows.columns, *columns)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    with_counts = with_running_aggregates(
        rows, keys, order, row_count, **{output_col: before("sum", lit(1))}
    )
    return with_counts.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each key, numbered from 1 in `rank_col`. Supports very large `n`."""
    if n <= MAX_TOP_N:
        return top_n_per_group(rows, keys, order, n, rank_col)
    return with_row_number(rows, keys, order, rank_col).filter(col(rank_col) <= n)
