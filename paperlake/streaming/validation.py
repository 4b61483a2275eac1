"""Validate feed pages as they arrive and route their records to bronze or quarantine.

Streaming `dropDuplicates` would discard the duplicates that must be quarantined. Instead, the ids
delivered by each run are stored in a table, and a record is valid only if it inserts a new id.
Outputs are named after the micro-batch and tables commit it only once, so restarts are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull, lit

from paperlake.functions.records import REASON_DUPLICATE
from paperlake.ingest import quality
from paperlake.ingest.pages import get_page_quarantine
from paperlake.lake import Lake
from paperlake.operators.merge import UPDATED, WhenMatched, sum_on_match
from paperlake.sinks.commits import Increment
from paperlake.sinks.keyed_table import KeyedTable
from paperlake.sources.feed_xml import (
    explode_page_records,
    parse_pages,
    stage_parsed_pages,
    unreadable_pages,
)
from paperlake.streaming.runner import drain
from paperlake.workspace import materialize

_COUNT_COLUMNS = ("page_count", "unreadable_pages", *quality.REPORT_COUNT_COLUMNS)


def validate_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Validate a stream of pages and return the cumulative counts for each run."""
    seen_ids_table = lake.keyed_table("delivered_ids", ["run_no", "id"])
    counts_table = lake.keyed_table("feed_validation", ["run_no"])

    def validate_batch(batch_df: DataFrame, increment: Increment) -> None:
        parsed_pages = stage_parsed_pages(parse_pages(batch_df)).rows
        batch_validated = materialize(
            quality.validate_records(explode_page_records(parsed_pages))
        )
        validated = _reject_seen_ids(batch_validated, seen_ids_table, increment)

        get_page_quarantine(lake).write(unreadable_pages(parsed_pages), increment.name)
        lake.rejected.write(quality.rejected(validated), increment.name)
        valid_records = quality.filter_valid_records(validated).withColumn(
            "delivered_at", current_timestamp()
        )
        lake.bronze.write(valid_records, increment.name)
        sum_counts = WhenMatched(values=sum_on_match(*_COUNT_COLUMNS))
        counts_table.merge(
            _compute_run_counts(parsed_pages, validated),
            sum_counts,
            increment=increment,
        )

    drain(pages, lake.progress("feed_validation"), validate_batch)
    return counts_table.read_or_empty(
        ", ".join(f"{name} bigint" for name in ("run_no", *_COUNT_COLUMNS))
    )


def _reject_seen_ids(
    validated: DataFrame, seen_ids_table: KeyedTable, increment: Increment
) -> DataFrame:
    """Mark valid records as duplicates if an earlier micro-batch had their id for the same run."""
    candidates = quality.filter_valid_records(validated)
    keys = list(seen_ids_table.keys)
    commit = seen_ids_table.merge(candidates.select(*keys), increment=increment)
    if not commit.metrics["rows_updated"]:
        return validated
    existing_ids = seen_ids_table.changes(commit.commit_no).filter(
        col("merge_action") == UPDATED
    )
    duplicates = existing_ids.select(
        *keys, lit(REASON_DUPLICATE).alias("rejection_reason")
    )
    return quality.rejected(validated).unionByName(
        candidates.join(duplicates, keys, "left")
    )


def _compute_run_counts(parsed_pages: DataFrame, validated: DataFrame) -> DataFrame:
    page_counts = parsed_pages.groupBy("run_no").agg(
        count("*").alias("page_count"),
        count_if(isnull("entries")).alias("unreadable_pages"),
    )
    record_counts = validated.groupBy("run_no").agg(
        *quality.report_count_aggregates().values()
    )
    return page_counts.join(record_counts, "run_no", "left").fillna(0)
