"""Validation of captured feed pages, so an error page is never mistaken for the end of the data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, count_if, isnull, lit, when

from paperlake.functions.text import digest
from paperlake.ingest.run import RunOutcome, RunRequest, ingest
from paperlake.lake import Lake
from paperlake.operators.skew import with_group_aggregates
from paperlake.sinks.batch_folder import BatchFolder
from paperlake.sources.feed_xml import (
    PAGE_SCHEMA,
    explode_page_records,
    parse_pages,
    stage_parsed_pages,
    unreadable_pages,
    with_entries,
)
from paperlake.workspace import Staged, stage_scope

log = logging.getLogger(__name__)


def get_page_quarantine(lake: Lake) -> BatchFolder:
    """Return the quarantine folder for unreadable pages and their raw bodies."""
    return lake.quarantine("unreadable_pages", PAGE_SCHEMA)


def quarantine_pages(lake: Lake, unreadable: DataFrame, all_pages: DataFrame) -> None:
    """Quarantine unreadable pages, writing one batch for every run in `all_pages`."""
    batch_name = concat(lit("run-"), "run_no")
    get_page_quarantine(lake).write_each(
        unreadable, batch_name, all_pages.select(batch_name)
    )


def take_in_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Extract records from readable pages and quarantine the other pages by `run_no`."""
    parsed = _stage_parsed_pages(pages).rows
    quarantine_pages(lake, unreadable_pages(parsed), parsed)
    return explode_page_records(parsed)


@stage_scope()
def ingest_pages(lake: Lake, pages: DataFrame, request: RunRequest) -> RunOutcome:
    """Run one ingestion over unaudited pages, quarantining the unreadable ones."""
    parsed = _stage_parsed_pages(pages.withColumn("run_no", lit(request.number))).rows
    get_page_quarantine(lake).write(unreadable_pages(parsed), request.stem)
    return ingest(lake, explode_page_records(parsed), request)


def audit_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Return each page's status, entry count and the earlier page it duplicates, if any.

    Unreadable pages are quarantined. Bodies are parsed once and compared by digest.
    """
    summaries = stage_parsed_pages(
        with_entries(pages).select(
            "page_no",
            "run_no",
            "fetched_at",
            array_size("entries").alias("entry_count"),
            digest("body").alias("digest"),
            when(isnull("entries"), col("body")).alias("body"),
        )
    ).rows
    quarantine_pages(lake, summaries.filter("entry_count IS NULL"), summaries)

    with_first_page = with_group_aggregates(
        summaries,
        ["run_no", "digest"],
        ["page_no"],
        least_size=2,
        first=F.min("page_no"),
    )
    entry_count = col("entry_count")
    first_page_no = col("first")
    status = (
        when(entry_count > 0, "ok")
        .when(entry_count == 0, "empty")
        .otherwise("unreadable")
    )
    return with_first_page.select(
        "page_no",
        "run_no",
        status.alias("status"),
        "entry_count",
        when(first_page_no < col("page_no"), first_page_no).alias("repeats_page_no"),
    )


def _stage_parsed_pages(pages: DataFrame) -> Staged:
    parsed = stage_parsed_pages(
        parse_pages(pages), unreadable=count_if(isnull("entries"))
    )
    if parsed.metrics["unreadable"]:
        log.warning("setting %d unreadable pages aside", parsed.metrics["unreadable"])
    return parsed
