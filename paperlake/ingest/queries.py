"""Ingestion jobs that read from a capture. All writes go to a scratch lake."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from paperlake.functions.records import is_field_populated, missing_fields, published_ts
from paperlake.functions.times import as_utc, seconds_between
from paperlake.ingest import quality, quarantine, run, window
from paperlake.ingest.pages import audit_pages
from paperlake.ingest.run import (
    DEFAULT_PHRASE,
    QualityGateError,
    RunOutcome,
    RunRequest,
)
from paperlake.lake import Lake
from paperlake.schema import RECORD_FIELDS, REQUIRED_FIELDS
from paperlake.sources.capture import Capture
from paperlake.sources.feed_xml import (
    explode_page_records,
    parse_pages,
    stage_parsed_pages,
)

# Default window end times for consecutive runs.
RUN_ENDS = (datetime(2024, 1, 21), datetime(2024, 2, 10), datetime(2024, 3, 1))


def ingest_run(
    spark: SparkSession,
    folder: str,
    phrase: str = DEFAULT_PHRASE,
    end: datetime = RUN_ENDS[-1],
) -> DataFrame:
    """Ingest one phrase from captured pages and report the destination of every batch record.

    The run is uncapped and starts at the phrase's stored watermark. `destination` is 'quarantine'
    if the record failed validation, 'withheld' if its batch failed the quality gate, and 'bronze'
    otherwise. `mark_after` is the watermark for the next run.
    """
    capture = Capture(spark, folder)
    lake = Lake.scratch(spark)
    lake.marks.adopt(capture.read("stored_marks"), phrase)
    feed = _load_page_records(capture)
    outcome = _try_ingest(lake, feed, RunRequest(phrase, end, max_results=None))

    if outcome.status == run.FAILED:
        batch = run.stage_batch(feed, outcome.request, outcome.mark_before)
        valid = quality.filter_valid_records(quality.validate_records(batch.rows))
        destination = "withheld"
    else:
        valid, destination = lake.bronze.read(), "bronze"
    output_cols = ["page_no", "pos", "id", "title", "published"]
    return (
        valid.select(*output_cols, lit(destination).alias("destination"))
        .union(lake.rejected.read().select(*output_cols, lit("quarantine")))
        .withColumn("mark_after", lit(lake.marks.read(phrase)))
    )


def ingest_incremental_runs(
    spark: SparkSession,
    folder: str,
    phrase: str = DEFAULT_PHRASE,
    ends: tuple[datetime, ...] = RUN_ENDS,
) -> DataFrame:
    """Run consecutive ingestions whose only shared state is the stored watermark.

    The first run starts at the default watermark, and each later run re-reads the watermark's
    minute. Returns one row per run, with the watermark before and after and the number of records
    read, rejected and written to bronze.
    """
    requests = [
        RunRequest(phrase, end, max_results=None, take_undated=False) for end in ends
    ]
    return _run_sequentially(Capture(spark, folder), requests)


def ingest_capped_runs(
    spark: SparkSession,
    folder: str,
    phrase: str = DEFAULT_PHRASE,
    ends: tuple[datetime, ...] = RUN_ENDS,
) -> DataFrame:
    """Measure watermark lag on a high-volume feed under the default record cap.

    Each run reads all records in the watermark's minute plus the 100 oldest after it. Returns one
    row per run, where `behind_seconds` is the lag from the new watermark to the window end.
    """
    requests = [
        RunRequest(phrase, end, take_undated=False, drain_mark_minute=True)
        for end in ends
    ]
    runs = _run_sequentially(Capture(spark, folder), requests)
    return runs.withColumn("behind_seconds", seconds_between("mark_after", "run_end"))


def ingest_restart_after_stop(
    spark: SparkSession,
    folder: str,
    phrase: str = "velorian lattice",
    end: datetime = RUN_ENDS[-1],
) -> DataFrame:
    """Simulate recovery from a crash after publishing a batch but before saving the watermark.

    The retry has the same run id, so it overwrites the first attempt's batch. Returns one row per
    record in the final bronze data, with the watermark before and after the retry.
    """
    capture = Capture(spark, folder)
    lake = Lake.scratch(spark)
    lake.marks.adopt(capture.read("stored_marks"), phrase)
    feed = capture.read("feed_records")
    request = RunRequest(
        phrase, end, max_results=None, max_rejection_rate=0.5, take_undated=False
    )
    run.land_batch(lake, feed, request)
    retry_outcome = _try_ingest(lake, feed, request)
    return lake.bronze.read().select(
        *RECORD_FIELDS,
        lit(retry_outcome.mark_before).alias("mark_at_restart"),
        lit(lake.marks.read(phrase)).alias("mark_after"),
    )


def feed_page_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the papers from the feed's XML responses.

    Returns one row per entry, identified by `page_no` and `pos`, without validation or
    deduplication. Malformed pages produce no rows.
    """
    return _load_page_records(Capture(spark, folder)).select(
        "page_no", "pos", "run_no", *RECORD_FIELDS
    )


def feed_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that fetched pages are valid feed responses, and quarantine those that are not.

    Returns one row per page, with its status ('ok', 'empty' or 'unreadable'), its entry count and,
    for duplicates, the first page in the same run with an identical body.
    """
    return audit_pages(
        Lake.scratch(spark), Capture(spark, folder).read("feed_pages", spread=True)
    )


def run_backlog_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feed request and backlog size for each listed run.

    Returns one row per run, planned from its phrase's stored watermark and ignoring the cap, with
    the window, search query, batch name, and pending record and page counts.
    """
    read = Capture(spark, folder).read
    return window.plan_runs(
        read("feed_records"), read("ingest_runs"), read("stored_marks")
    )


def window_scan_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next capped batch for every tracked phrase.

    Returns up to 100 rows per phrase: the oldest dated records that mention it, from its watermark
    to the date of its latest run. Invalid and duplicate records are included.
    """
    read = Capture(spark, folder).read
    return window.select_next_batches(
        read("feed_records"), read("ingest_runs"), read("stored_marks")
    )


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the blank required fields that would cause each feed record to be rejected.

    Returns one row per record, listing and counting the blank fields among id, title, authors and
    published. Strings of only Unicode whitespace count as blank; non-empty arrays never do.
    """
    missing_count = sum(
        (~is_field_populated(name)).cast("int") for name in REQUIRED_FIELDS
    )
    records = Capture(spark, folder).read("feed_records")
    return records.select(
        "record_no",
        missing_fields().alias("missing_fields"),
        missing_count.alias("missing_count"),
    )


def published_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record's submission date without failing the job on invalid values.

    Returns one row per record, with the raw string, whether it is a valid feed timestamp, and the
    parsed UTC timestamp.
    """
    records = (
        Capture(spark, folder)
        .read("feed_records")
        .withColumn("published_ts", published_ts())
    )
    is_valid = isnotnull("published_ts").alias("is_valid")
    return records.select("record_no", "published", is_valid, "published_ts")


def quality_report_and_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality metrics and the quality gate result for every listed run.

    Returns one row per run, computed over its uncapped records. Each rejection is counted under the
    first rule that failed. An empty run has a null rate and passes. Nothing is written.
    """
    reports = _load_run_reports(Capture(spark, folder))
    return reports.select(
        "run_no", *quality.REPORT_COUNT_COLUMNS, "rejection_rate", "passed"
    )


def gate_limit_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest candidate rejection rate thresholds against each phrase's past runs.

    Returns one row per phrase and threshold, with the number of runs that would have failed and
    the number of valid records that would have been withheld as a result.
    """
    return quality.evaluate_thresholds(_load_run_reports(Capture(spark, folder)))


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Classify invalid records as resolved or still needing to be refetched.

    Returns one row per invalid record, matched to the first valid record with its id. The status is
    'recovered' if the match is from a later run, 'already_had' if it is from the same or an earlier
    run, 'outstanding' if there is no match, or 'no_id' if the id is blank.
    """
    return quarantine.trace_recovery(Capture(spark, folder).read("feed_records"))


def quarantine_date_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair records whose only error is a date in a different ISO 8601 format.

    Returns one row per repair attempt. Dates with no time, fractional seconds or an offset are
    normalized to UTC and `released` to bronze. Unparseable dates stay in quarantine.
    """
    records = Capture(spark, folder).read("feed_records")
    return quarantine.repair_dates(Lake.scratch(spark), records, "date_repair")


def quarantine_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample invalid records for manual review, stratified by rejection reason.

    Returns up to 25 rows per reason, with that reason's total record count. Sampling is uniform
    within each reason and deterministic for a given input.
    """
    return quarantine.sample_invalid_records(
        Capture(spark, folder).read("feed_records")
    )


def _try_ingest(lake: Lake, feed: DataFrame, request: RunRequest) -> RunOutcome:
    """Run an ingestion, returning the outcome instead of raising if the quality gate fails."""
    try:
        return run.ingest(lake, feed, request)
    except QualityGateError as exc:
        return exc.outcome


def _run_sequentially(capture: Capture, requests: list[RunRequest]) -> DataFrame:
    feed = capture.read("feed_records")
    lake = Lake.scratch(capture.spark)
    for request in requests:
        _try_ingest(lake, feed, request)
    return run.read_run_log(lake).select(
        "run_end",
        "mark_before",
        "total_input",
        "rejected_count",
        "landed_count",
        "mark_after",
    )


def _load_page_records(capture: Capture) -> DataFrame:
    return explode_page_records(
        stage_parsed_pages(parse_pages(capture.read("feed_pages", spread=True))).rows
    )


def _load_run_reports(capture: Capture) -> DataFrame:
    counts = quality.count_raw_records(capture.read("feed_records"))
    return quality.build_run_reports(capture.read("ingest_runs"), counts)
