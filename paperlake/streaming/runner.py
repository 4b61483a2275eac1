"""Run a streaming query until all available data has been processed."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from paperlake import files
from paperlake.sinks.commits import Increment
from paperlake.sinks.keyed_table import KeyedTable
from paperlake.workspace import stage_scope


def drain(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, Increment], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on every new micro-batch, checkpointing after each, then stop.

    After a crash, the last micro-batch is replayed with the same rows and the same `Increment`.
    The `Increment` includes the stream id from the checkpoint metadata, so a stream started from
    scratch is not mistaken for a replay. Data staged by `process_batch` is released after each
    micro-batch.
    """
    spark = stream.sparkSession

    @stage_scope()
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        process_batch(batch_df, Increment(stream_id, batch_id))

    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(
        outputMode=output_mode, checkpointLocation=checkpoint_dir
    ).awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, checkpoint_dir: str, table: KeyedTable
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the table's contents.

    Each micro-batch holds the full new value of every changed group, so replays are idempotent.
    """
    drain(
        aggregate_df,
        checkpoint_dir,
        lambda batch_df, _: table.merge(batch_df),
        "update",
    )
    return table.read_or_empty(aggregate_df.schema)
