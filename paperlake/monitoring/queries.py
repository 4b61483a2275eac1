"""Entry points that run the monitoring reports on a capture."""

from pyspark.sql import DataFrame, SparkSession
from paperlake.lake import Lake
from paperlake.monitoring import feed, layers, sketches
from paperlake.operators.phrases import get_tracked_phrases
from paperlake.sources.capture import Capture


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each run's fields to help detect data drift in the feed.

    Returns one row per run and field, with the row, null, blank and distinct counts and the maximum
    length in characters or list elements.
    """
    return feed.profile_fields(Capture(spark, folder).read("feed_records"))


def reread_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each run's data had already been fetched by earlier runs.

    Returns one row per run, with its distinct ids split into new papers, new versions of known
    papers and previously read ids.
    """
    return feed.compute_run_overlap(Capture(spark, folder).read("feed_records"))


def mark_stall_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Find minutes with enough submissions to stop a capped run from advancing its watermark.

    Returns the ten minutes with the most distinct ids for each tracked phrase. `stalls` flags those
    that reach the default result limit.
    """
    read = Capture(spark, folder).read
    return feed.find_busiest_minutes(
        read("feed_records"), get_tracked_phrases(read("ingest_runs"))
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile papers across the feed, bronze and silver layers.

    Returns one row per paper id in any layer, with its row counts, its highest version in the feed
    and in the lake, and a status of 'current', 'stale', 'not_landed' or 'lake_only'.
    """
    read = Capture(spark, folder).read
    return layers.reconcile_layers(
        read("feed_records"), read("bronze_records"), read("stored_papers")
    )


def silver_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trace data quality failures in silver to the batches that wrote them.

    Returns one row per batch and expectation, with the number of failing rows and an example
    paper id.
    """
    return layers.audit_silver(Capture(spark, folder).read("stored_papers"))


def resubmitted_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate papers that a merge on id cannot detect.

    Returns one row per dated paper that shares an author and a title (ignoring case and whitespace)
    with an earlier paper, with the earliest such paper and the days between them.
    """
    return layers.find_resubmissions(Capture(spark, folder).read("stored_papers"))


def approx_unique_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct papers and authors over any set of days without rescanning the feed.

    Stores sketches per category and fetch day. Returns one row for each, plus a rollup per category
    with a null day, computed by merging the sketches. The relative error is about 1%.
    """
    records = Capture(spark, folder).read("feed_records")
    table = Lake.scratch(spark).table(sketches.DAILY_SKETCHES)
    daily_df = table.overwrite(sketches.daily_sketches(records))
    return sketches.estimate_distinct_counts(
        daily_df.unionByName(sketches.merge_daily_sketches(daily_df))
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the feed's arrival lag, for sizing the overlap between ingestion windows.

    Returns one row per primary category, including null, with the approximate p50, p90 and p99 and
    the exact maximum of the seconds from submission to fetch.
    """
    return sketches.estimate_arrival_lag(Capture(spark, folder).read("feed_records"))


def approx_frequent_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent authors in the feed, using memory independent of author cardinality.

    Returns one row per author with roughly 0.04% or more of all authorships, with an estimated
    count whose error is at most 0.01% of the total.
    """
    return sketches.find_frequent_authors(Capture(spark, folder).read("feed_records"))
