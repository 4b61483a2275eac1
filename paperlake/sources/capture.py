"""Readers for a capture: a directory with one Parquet table per stage of the paper pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paperlake import files
from paperlake.schema import RECORD_SCHEMA
from paperlake.settings import INCREMENT_BYTES, SPREAD_BYTES

SCHEMAS = {
    "ingest_runs": (
        "run_no bigint, run_id string, phrase string, logical_date timestamp, "
        "max_results bigint, max_rejection_rate double"
    ),
    "stored_marks": "phrase string, last_submitted_date string, updated_at string",
    "feed_pages": "page_no bigint, run_no bigint, fetched_at timestamp, body string",
    "feed_records": f"record_no bigint, run_no bigint, fetched_at timestamp, {RECORD_SCHEMA}",
    "bronze_files": "file_no bigint, file_name string, landed_at timestamp, body string",
    "bronze_records": f"row_no bigint, batch_id bigint, landed_at timestamp, {RECORD_SCHEMA}",
    "stored_papers": f"paper_id string, batch_id bigint, ingested_at timestamp, {RECORD_SCHEMA}",
}


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that cap micro-batch size and never skip files due to age."""
    max_batch_bytes = spark.sparkContext.defaultParallelism * INCREMENT_BYTES.of(spark)
    return {"maxBytesPerTrigger": str(max_batch_bytes), "maxFileAge": "36500d"}


def stream_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream a Parquet table from either a directory or a single file."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    # The file source rejects a plain file path, but accepts a glob that matches only that file.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**stream_options(spark))
        .parquet(glob_pattern)
    )


@dataclass(frozen=True)
class Capture:
    """Reads `<folder>/<table>.parquet` with the table's declared schema.

    Set `spread` before expensive per-row work such as parsing. It repartitions tables that are too
    small to give every core a row group. Larger tables are not shuffled.
    """

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path to the table's file or directory."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Read the table as a batch DataFrame."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table))
        return self._spread(table, df) if spread else df

    def stream(self, table: str, spread: bool = False) -> DataFrame:
        """Read the table as a stream, picking up new files as they arrive."""
        df = stream_parquet(self.spark, self.location(table), SCHEMAS[table])
        return self._spread(table, df) if spread else df

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        if files.total_size(
            self.spark, self.location(table)
        ) > num_cores * SPREAD_BYTES.of(self.spark):
            return df
        return df.repartition(num_cores, df.columns[0])


def stored_papers(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Read the papers that were in the silver layer at capture time."""
    return Capture(spark, folder).read("stored_papers", spread)
