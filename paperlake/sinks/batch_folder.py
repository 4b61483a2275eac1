"""Batch-partitioned file sink with idempotent writes: rewriting a batch overwrites it."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit, struct, to_json
from pyspark.sql.types import StructType

from paperlake import files
from paperlake.operators.chunks import map_chunks
from paperlake.sources.capture import stream_options
from paperlake.workspace import observe_metrics

_BATCH_PREFIX = "batch="
_JSON_OPTIONS = {"ignoreNullFields": "false"}
# A JSON array is parsed in one piece, so limit each one to a few tens of megabytes.
_RECORDS_PER_ARRAY = 20_000


@dataclass(frozen=True)
class BatchFolder:
    """Stores each batch in a `batch=NAME` partition, which tasks can read and write in parallel.

    JSON output is UTF-8 and preserves null fields and non-ASCII text. Files use JSON Lines or,
    with `as_arrays`, hold a single array of records that any JSON parser can read.

    An empty batch creates no partition, but still overwrites any existing data for that batch.
    """

    spark: SparkSession
    location: str
    schema: str
    file_format: str = "json"
    as_arrays: bool = False

    def write(self, rows: DataFrame, batch_name: str) -> None:
        """Write a single batch, overwriting it if it exists."""
        existing = {
            batch: folder
            for batch, folder in self._folders().items()
            if batch == batch_name
        }
        self._replace(self._named(rows, lit(batch_name)), existing)

    def write_each(
        self, rows: DataFrame, batch_col: Column, batch_names_df: DataFrame
    ) -> None:
        """Write multiple batches in one job. Small batches get one file; large ones are split.

        `batch_names_df` has a single column listing every batch in the job, including empty ones.
        """
        existing = self._folders()
        if existing:
            existing_df = self.spark.createDataFrame(
                pa.table({"batch": list(existing)})
            )
            overwrite_df = (
                batch_names_df.toDF("batch")
                .distinct()
                .join(existing_df, "batch", "left_semi")
            )
            existing = {
                row.batch: existing[row.batch] for row in overwrite_df.collect()
            }
        self._replace(self._named(rows, batch_col).hint("rebalance", "batch"), existing)

    def write_empty(self, batch_name: str) -> None:
        """Write an empty batch, truncating its partition if one exists."""
        if folder := self._folders().get(batch_name):
            self._overwrite_empty(folder)

    def read(self) -> DataFrame:
        """Read all batches with their `batch` column. Filtering on it prunes partitions."""
        paths = [self.location] if files.exists(self.spark, self.location) else []
        return (
            self.spark.read.schema(self._named_schema)
            .format(self.file_format)
            .load(paths)
        )

    def stream(self) -> DataFrame:
        """Stream rows as batches arrive. An overwritten batch has new files, so it is read again.

        Its old files may be deleted after the stream has listed them and are safe to skip.
        """
        files.make_folder(self.spark, self.location)
        reader = self.spark.readStream.schema(self.schema).format(self.file_format)
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        return reader.options(**stream_options(self.spark)).load(self.location)

    @property
    def _named_schema(self) -> str:
        return f"{self.schema}, batch string"

    def _named(self, rows: DataFrame, batch_col: Column) -> DataFrame:
        schema_columns = StructType.fromDDL(self.schema).names
        return rows.select(
            *(c for c in schema_columns if c in rows.columns), batch_col.alias("batch")
        )

    def _folders(self) -> dict[str, str]:
        """Map each existing batch name to its partition directory."""
        children = files.list_child_names(self.spark, self.location)
        return {
            unquote(c.removeprefix(_BATCH_PREFIX)): c
            for c in children
            if c.startswith(_BATCH_PREFIX)
        }

    def _replace(self, rows: DataFrame, existing: Mapping[str, str]) -> None:
        """Overwrite partitions dynamically, then truncate `existing` ones that received no rows."""
        observed_df, observation = observe_metrics(rows, written=collect_set("batch"))
        writer = self._writer(observed_df if existing else rows).partitionBy("batch")
        writer.save(self.location, mode="overwrite", partitionOverwriteMode="dynamic")
        if existing:
            for batch_name in existing.keys() - observation.get["written"]:
                self._overwrite_empty(existing[batch_name])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.as_arrays:
            return rows.write.format(self.file_format).options(**_JSON_OPTIONS)
        json_col = to_json(struct(*rows.drop("batch").columns), _JSON_OPTIONS)
        sorted_df = rows.select("batch", json_col.alias("json")).sortWithinPartitions(
            "batch"
        )
        arrays_df = map_chunks(
            sorted_df, _RECORDS_PER_ARRAY, "batch string, json string", _to_json_arrays
        )
        return arrays_df.write.format("text").option("maxRecordsPerFile", 1)

    def _overwrite_empty(self, folder: str) -> None:
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        empty_df.write.save(f"{self.location}/{folder}", self.file_format, "overwrite")


def _to_json_arrays(records: pa.Table) -> pa.Table:
    """Combine consecutive records from the same batch into a JSON array."""
    batch_runs = pc.run_end_encode(records["batch"].chunk(0))
    record_lists = pa.ListArray.from_arrays(
        [0, *batch_runs.run_ends.to_pylist()], records["json"].chunk(0)
    )
    json_arrays = pc.binary_join_element_wise(
        "[", pc.binary_join(record_lists, ","), "]", ""
    )
    return pa.table({"batch": batch_runs.values, "json": json_arrays})
