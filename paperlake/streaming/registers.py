"""Streaming aggregates over the feed, held in Spark's state store and upserted into tables.

Neither uses a watermark, because records can arrive arbitrarily late and must still be counted.
Rows are partially aggregated before the shuffle, so a hot paper or hour is not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, window

from paperlake.functions.records import with_paper_key
from paperlake.ingest.quality import (
    DEFAULT_MAX_REJECTION_RATE,
    report_count_aggregates,
    with_validation_errors,
)
from paperlake.lake import Lake
from paperlake.streaming.runner import upsert_streaming_aggregate


def track_sightings(lake: Lake, records: DataFrame) -> DataFrame:
    """Track each paper's first and last fetch times, delivery count and highest version."""
    by_paper = with_paper_key(records).groupBy("paper_id")
    sightings = by_paper.agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        min_by("run_no", struct("fetched_at", "record_no")).alias("first_run_no"),
        count("*").alias("deliveries"),
        F.max("version_no").alias("top_version"),
    )
    table = lake.keyed_table("paper_sightings", ["paper_id"])
    return upsert_streaming_aggregate(
        sightings, lake.progress("paper_sightings"), table
    )


def monitor_error_rate(
    lake: Lake,
    records: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    threshold: float = DEFAULT_MAX_REJECTION_RATE,
) -> DataFrame:
    """Compute the error rate over sliding windows of fetch time, alerting above `threshold`."""
    count_aggregates = report_count_aggregates()
    count_columns = ("total_input", "missing_fields", "invalid_date")
    error_rate = (col("missing_fields") + col("invalid_date")) / col("total_input")
    window_stats = (
        with_validation_errors(records)
        .groupBy(window("fetched_at", window_duration, slide_duration))
        .agg(*(count_aggregates[name] for name in count_columns))
        .select(
            col("window.start").alias("window_start"),
            *count_columns,
            error_rate.alias("fault_rate"),
            (error_rate > threshold).alias("alert"),
        )
    )
    table = lake.keyed_table("quality_windows", ["window_start"])
    return upsert_streaming_aggregate(
        window_stats, lake.progress("quality_windows"), table
    )
