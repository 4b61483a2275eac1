"""Bronze-to-silver streams. The first micro-batch creates the table and later ones merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from paperlake.bronze.upkeep import file_quarantine
from paperlake.lake import Lake
from paperlake.silver.columns import (
    Precedence,
    from_bronze_files,
    from_bronze_rows,
    from_published,
)
from paperlake.silver.table import SilverTable
from paperlake.sinks.commits import Increment
from paperlake.sources.bronze_json import (
    AddedField,
    file_records,
    parse_files,
    unreadable_files,
)
from paperlake.sources.capture import SCHEMAS, stream_parquet
from paperlake.streaming.runner import drain
from paperlake.workspace import Staged

# Fields the feed now sends in addition to the original seven.
SCHEMA_EVOLUTION_FIELDS = (
    AddedField("comment", "string", "comment"),
    AddedField("page_count", "bigint", "page_count"),
    AddedField("withdrawn", "boolean", "withdrawn"),
    AddedField("pdf_link", "string", "links.pdf"),
)


def load_published(lake: Lake, silver: SilverTable) -> None:
    """Merge the batches that ingestion has published to bronze into silver."""

    def merge_batch(batch_df: DataFrame, increment: Increment) -> None:
        silver.merge(from_published(batch_df, increment.number), increment)

    drain(lake.bronze.stream(), lake.progress("published_to_silver"), merge_batch)


def load_files(
    lake: Lake,
    file_stream: DataFrame,
    silver: SilverTable,
    added_fields: Sequence[AddedField] = (),
) -> None:
    """Merge a stream of multi-line JSON files into silver, quarantining unreadable files.

    If `added_fields` is given, the silver table must already exist. Any of those fields missing
    from its schema are added first.
    """
    added_columns = {field.column: field.kind for field in added_fields}
    if added_columns:
        silver.add_columns(added_columns)

    def merge_batch(batch_df: DataFrame, increment: Increment) -> None:
        parsed = Staged(
            parse_files(batch_df, added_fields), unreadable=count_if(isnull("objects"))
        )
        if parsed.metrics["unreadable"]:
            file_quarantine(lake).write(unreadable_files(parsed.rows), increment.name)
        updates = from_bronze_files(
            file_records(parsed.rows), increment.number, *added_columns
        )
        silver.merge(updates, increment)

    drain(file_stream, lake.progress("files_to_silver"), merge_batch)


def load_rows(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_dir: str,
    precedence: Precedence = Precedence.LAST_ARRIVAL,
) -> SilverTable:
    """Merge the bronze Parquet table at `source_path` into the silver table at `table_path`."""
    silver = SilverTable.at(spark, table_path, precedence)
    bronze_stream = stream_parquet(spark, source_path, SCHEMAS["bronze_records"])
    drain(from_bronze_rows(bronze_stream), checkpoint_dir, silver.merge)
    return silver
