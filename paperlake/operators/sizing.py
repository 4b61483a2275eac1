"""Partition sizing for shuffles whose rows are exploded downstream.

Adaptive query execution sizes a task by its shuffle input bytes. If that input explodes into many
rows that are then sorted or grouped, the task spills them to disk.
"""

import math

from pyspark.sql import DataFrame

from paperlake.settings import TASK_ROWS


def repartition_for_row_count(
    df: DataFrame, exploded_row_count: int, *keys: str
) -> DataFrame:
    """Repartition by `keys` into enough partitions for `exploded_row_count` downstream rows."""
    spark = df.sparkSession
    num_partitions = math.ceil(exploded_row_count / TASK_ROWS.of(spark))
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
