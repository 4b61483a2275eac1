"""Entry points that run the streaming jobs on a capture's tables.

They write to a scratch lake by default. Given a persistent lake, a monitor resumes from its last
checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from paperlake.lake import Lake
from paperlake.operators.phrases import get_tracked_phrases
from paperlake.silver.columns import SILVER_COLUMNS
from paperlake.silver.table import SILVER_TABLE, SilverTable
from paperlake.sources.capture import Capture
from paperlake.streaming.alerts import raise_alerts
from paperlake.streaming.landing import track_landings
from paperlake.streaming.registers import track_sightings, monitor_error_rate
from paperlake.streaming.silver import load_files, load_rows
from paperlake.streaming.trends import track_trends
from paperlake.streaming.validation import validate_pages


def silver_first_load(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Create the silver table from a stream of bronze JSON files.

    Returns one row per paper in the final table. The most recently landed file takes precedence,
    then the highest version within it. Unreadable files and records without a paper id are
    quarantined.
    """
    lake = Lake.scratch(spark)
    silver = SilverTable.of(lake)
    load_files(
        lake, Capture(spark, capture_dir).stream("bronze_files", spread=True), silver
    )
    return silver.read().select(*SILVER_COLUMNS)


def silver_stream_upsert(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Upsert the stream of bronze rows into an existing silver table.

    Returns one row per paper in the final table. The latest batch overwrites a paper's entire row,
    and papers absent from bronze keep their load time.
    """
    capture = Capture(spark, capture_dir)
    lake = Lake.scratch(spark)
    table_path = lake.path("tables", SILVER_TABLE)
    SilverTable.at(spark, table_path).adopt(capture.read("stored_papers"))
    silver = load_rows(
        spark,
        capture.location("bronze_records"),
        table_path,
        lake.progress(SILVER_TABLE),
    )
    return silver.read().select(*SILVER_COLUMNS)


def stream_feed_validation(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route records from incoming pages to bronze or quarantine, with no cap or quality gate.

    Returns one row per run, with its page and record counts by outcome. Duplicate ids are detected
    across the whole run, with no time limit.
    """
    pages = Capture(spark, capture_dir).stream("feed_pages", spread=True)
    return validate_pages(lake or Lake.scratch(spark), pages).drop("rejected_count")


def stream_category_trends(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain monthly category counts, updated after every bronze micro-batch.

    Returns one row per month and category that has papers. Each paper is counted once, using its
    latest row, even if that row arrives late or out of order.
    """
    bronze_stream = Capture(spark, capture_dir).stream("bronze_records")
    return track_trends(lake or Lake.scratch(spark), bronze_stream).drop(
        "unique_papers"
    )


def stream_paper_sightings(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Keep a permanent record of when and how often the feed delivered each paper.

    Returns one row per paper id with its first and last fetch times, the run of the first fetch,
    the delivery count and the highest version.
    """
    feed_stream = Capture(spark, capture_dir).stream("feed_records")
    return track_sightings(lake or Lake.scratch(spark), feed_stream)


def stream_quality_windows(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect degrading feed quality before a run fails its quality gate.

    Returns one row per 24-hour window of fetch time, sliding every six hours, with the fraction of
    records that have a missing field or invalid date. `alert` is set above the default threshold.
    Duplicates do not count as errors.
    """
    feed_stream = Capture(spark, capture_dir).stream("feed_records")
    return monitor_error_rate(lake or Lake.scratch(spark), feed_stream)


def stream_landing_delay(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Monitor the SLA that a fetched record lands in bronze within a day.

    Returns one row per fetched record with an id, holding that id's first landing within 24 hours
    of the fetch and the delay. `missed` is set if there is no such landing.
    """
    capture = Capture(spark, capture_dir)
    feed_stream = capture.stream("feed_records")
    bronze_stream = capture.stream("bronze_records")
    return track_landings(lake or Lake.scratch(spark), feed_stream, bronze_stream)


def stream_phrase_alerts(
    spark: SparkSession, capture_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Alert on papers that mention a tracked phrase and have never been in silver.

    Returns one row per phrase and paper, taken from the first bronze row that mentions the phrase.
    Later versions and restarts do not create duplicate alerts.
    """
    capture = Capture(spark, capture_dir)
    phrases = get_tracked_phrases(capture.read("ingest_runs"))
    bronze_stream = capture.stream("bronze_records")
    stored_papers = capture.read("stored_papers")
    return raise_alerts(
        lake or Lake.scratch(spark), bronze_stream, stored_papers, phrases
    ).drop("batch_id")


MONITORS = {
    "feed-validation": stream_feed_validation,
    "category-trends": stream_category_trends,
    "paper-sightings": stream_paper_sightings,
    "quality-windows": stream_quality_windows,
    "landing-delay": stream_landing_delay,
    "phrase-alerts": stream_phrase_alerts,
}
