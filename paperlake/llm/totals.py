"""Distributed prefix sums over an ordered table, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from paperlake.workspace import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the sum of each value over all preceding rows. `order_by` must uniquely identify a row.

    Rows are range-partitioned and summed within each partition. The totals of the preceding
    partitions are then added from an offsets table with one row per shuffle partition.
    """
    range_df = df.repartitionByRange(*order_by)
    # Range boundaries are sampled, so materialize to keep them consistent across both uses below.
    partitioned_df = materialize(range_df.withColumn("slice", spark_partition_id()))

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    totals_df = partitioned_df.groupBy("slice").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    global_window = Window.orderBy("slice")
    local_window = Window.partitionBy("slice").orderBy(*order_by)
    offsets = struct(
        *(sum_preceding(col(name), global_window).alias(name) for name in values)
    )
    sums = (
        (sum_preceding(v, local_window) + col("carried")[n]).alias(n)
        for n, v in values.items()
    )
    offsets_df = broadcast(totals_df.select("slice", offsets.alias("carried")))
    return partitioned_df.join(offsets_df, "slice").select(*df.columns, *sums)
