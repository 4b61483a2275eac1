"""Ingestion windows: the submission time range from a phrase's watermark to a run's logical date.

Feed queries have minute granularity and inclusive bounds, so the next run reads the watermark's
minute again. The merge into silver deduplicates the overlapping records.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    format_string,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from paperlake.functions.records import filter_dated_records, published_ts
from paperlake.functions.times import (
    as_utc,
    minute_start,
    format_minute,
    parse_feed_timestamp,
)
from paperlake.ingest.batches import batch_name
from paperlake.operators.ordered import before, first_n_per_key, with_running_aggregates
from paperlake.operators.phrases import (
    explode_by_phrase,
    get_tracked_phrases,
    mentions_phrase,
)
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import broadcast_if_small
from paperlake.schema import get_feed_order_columns
from paperlake.sinks.marks import DEFAULT_WATERMARK
from paperlake.workspace import Staged

# Maximum number of records per feed page, and the default batch size limit for a run.
PAGE_SIZE = 100
DEFAULT_MAX_RESULTS = 100


def in_window(
    timestamp: Column | str, start: Column | str, end: Column | str
) -> Column:
    """Check whether a timestamp is between `start` and `end` inclusive, at minute granularity."""
    return minute_start(timestamp).between(minute_start(start), minute_start(end))


def search_text(phrase: Column | str, start: Column | str, end: Column | str) -> Column:
    """Build the feed search query for a phrase and time window."""
    template = 'all:"%s" AND submittedDate:[%s TO %s]'
    return format_string(template, phrase, format_minute(start), format_minute(end))


def scan_window(
    records_df: DataFrame,
    phrase: str,
    start: datetime,
    end: datetime,
    take_undated: bool,
) -> DataFrame:
    """Return records that match the phrase and are in the window or, optionally, undated."""
    start, end = as_utc(start), as_utc(end)
    if not take_undated:
        records_df = records_df.filter(_year_range_predicate(start.year, end.year))
    is_in_window = in_window(published_ts(), lit(start), lit(end))
    return records_df.filter(
        coalesce(is_in_window, lit(take_undated)) & mentions_phrase(phrase)
    )


def take_oldest_records(
    batch_df: DataFrame, limit: int, exempt_minute: datetime | None = None
) -> DataFrame:
    """Return the oldest `limit` records of a run, so that the watermark skips no records.

    Undated records sort last. Records in `exempt_minute` are all kept and do not count toward
    the limit.
    """
    order_cols = get_feed_order_columns(batch_df)
    timestamp = published_ts()
    sort_key = struct(
        timestamp.isNull().alias("undated"), timestamp.alias("instant"), *order_cols
    )
    non_exempt_df = batch_df
    if exempt_minute:
        exempt_start = minute_start(lit(as_utc(exempt_minute)))
        non_exempt_df = batch_df.filter(
            ~minute_start(timestamp).eqNullSafe(exempt_start)
        )
    sort_keys_df = non_exempt_df.select("run_no", sort_key.alias("place"))
    oldest_df = first_n_per_key(sort_keys_df, ["run_no"], ["place"], limit, "ordinal")
    cutoff = oldest_df.filter(col("ordinal") == limit).agg(F.max("place")).scalar()
    return batch_df.filter(coalesce(sort_key <= cutoff, lit(True)))


def with_window_start(runs_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Add `window_start`: the phrase's stored watermark, or the default if missing or invalid."""
    start = coalesce(
        parse_feed_timestamp("last_submitted_date"), lit(DEFAULT_WATERMARK)
    )
    return runs_df.join(watermarks_df, "phrase", "left").select(
        *runs_df.columns, start.alias("window_start")
    )


def pending_records(
    records_df: DataFrame, runs_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return each phrase's matching dated records between its watermark and its latest run.

    Text matching runs only on records between the earliest window start and the latest window end.
    """
    phrases = get_tracked_phrases(runs_df)
    window_ends_df = runs_df.groupBy("phrase").agg(
        F.max("logical_date").alias("window_end")
    )
    windows = Staged(
        with_window_start(window_ends_df, watermarks_df),
        start=coalesce(F.min(unix_micros("window_start")), lit(0)),
        end=coalesce(F.max(unix_micros("window_end")), lit(0)),
    )
    time_range = windows.metrics["start"], windows.metrics["end"]
    years = (
        1970 + int(np.datetime64(micros, "us").astype("M8[Y]").astype(int))
        for micros in time_range
    )
    candidates_df = filter_dated_records(
        records_df.filter(_year_range_predicate(*years))
    ).filter(
        in_window(
            "published_ts", *(timestamp_micros(lit(micros)) for micros in time_range)
        )
    )
    windows_df = broadcast_if_small(windows.rows, windows.row_count)
    matched_df = explode_by_phrase(candidates_df, phrases).join(windows_df, "phrase")
    return matched_df.filter(in_window("published_ts", "window_start", "window_end"))


def select_next_batches(
    records_df: DataFrame,
    runs_df: DataFrame,
    watermarks_df: DataFrame,
    limit: int = DEFAULT_MAX_RESULTS,
) -> DataFrame:
    """Return the next batch for each phrase: its oldest `limit` pending records."""
    pending_df = pending_records(records_df, runs_df, watermarks_df)
    order_cols = ["published_ts", "record_no"]
    return top_n_per_group(pending_df, ["phrase"], order_cols, limit, "ordinal").select(
        "phrase", "ordinal", "record_no", "id", "published_ts"
    )


def plan_runs(
    records_df: DataFrame, runs_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Compute each run's window, search query, batch name and backlog from the stored watermark.

    All windows for a phrase start at its watermark, so a run's backlog is the cumulative sum of
    per-minute record counts at its logical date. This avoids joining records to runs.
    """
    minute_counts_df = (
        pending_records(records_df, runs_df, watermarks_df)
        .groupBy("phrase", minute_start("published_ts").alias("minute"))
        .agg(count("*").alias("records"))
    )
    run_ends_df = with_window_start(runs_df, watermarks_df).withColumn(
        "minute", minute_start("logical_date")
    )
    events = Staged(minute_counts_df.unionByName(run_ends_df, allowMissingColumns=True))
    # Count rows have a null run_no, so they sort before the runs that end in the same minute.
    timeline_df = with_running_aggregates(
        events.rows,
        ["phrase"],
        ["minute", "run_no"],
        events.row_count,
        backlog=before("sum", col("records")),
    )
    backlog = coalesce("backlog", lit(0))
    return timeline_df.filter("run_no IS NOT NULL").select(
        "run_no",
        "window_start",
        col("logical_date").alias("window_end"),
        search_text("phrase", "window_start", "logical_date").alias("search_text"),
        batch_name("run_id").alias("batch_name"),
        backlog.alias("pending_records"),
        ceil(backlog / PAGE_SIZE).alias("pages_needed"),
    )


def _year_range_predicate(first_year: int, last_year: int) -> Column:
    """Build a year range predicate on the raw `published` string.

    Every valid date starts with its year. Unlike a filter on the parsed timestamp, this predicate
    can be pushed down to the scan.
    """
    return col("published").between(f"{first_year:04d}", f"{min(last_year, 9999):04d}~")
