"""Incremental ingestion: read a window, validate it, write bronze and advance the watermark.

The watermark is updated last. A run that fails before then can be retried with the same run ID:
it reads the same window and overwrites its own outputs, so no records are lost or duplicated.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paperlake.functions.times import as_utc, format_feed_timestamp
from paperlake.ingest import quality
from paperlake.ingest.batches import BRONZE_ENDING, QUARANTINE_ENDING, output_stem
from paperlake.ingest.quality import (
    DEFAULT_MAX_REJECTION_RATE,
    REPORT_COUNT_COLUMNS,
    QualityReport,
)
from paperlake.ingest.window import (
    DEFAULT_MAX_RESULTS,
    take_oldest_records,
    scan_window,
)
from paperlake.lake import Lake
from paperlake.sinks.journal import Journal, now_iso
from paperlake.workspace import Staged, observe_metrics, stage_scope

log = logging.getLogger(__name__)

# Default search phrase for the daily run.
DEFAULT_PHRASE = "artificial intelligence"
PUBLISHED = "published"
NO_DATA = "no_data"
FAILED = "failed"


@dataclass(frozen=True)
class RunRequest:
    """Parameters for a single ingestion run.

    Attributes:
        phrase: Search phrase that records must contain.
        end: End of the ingestion window. Naive datetimes are treated as UTC.
        max_results: Batch size limit, keeping the oldest records. None or 0 disables the limit.
        max_rejection_rate: Maximum fraction of rejected records allowed by the quality gate.
        take_undated: Whether to include undated records, which match no window. They are
            quarantined and count toward the rejection rate.
        drain_mark_minute: Whether to exempt records in the watermark's minute from the limit,
            so that a minute with more than `max_results` records cannot stall the watermark.
        run_id: Identifier used in output names. Derived from `end` by default.
        run_no: Run number stored with each record. Derived from `end` by default.
    """

    phrase: str
    end: datetime
    max_results: int | None = DEFAULT_MAX_RESULTS
    max_rejection_rate: float = DEFAULT_MAX_REJECTION_RATE
    take_undated: bool = True
    drain_mark_minute: bool = False
    run_id: str | None = None
    run_no: int | None = None

    @property
    def name(self) -> str:
        """The run ID, derived from `end` if `run_id` is not set."""
        return self.run_id or f"scheduled__{as_utc(self.end).isoformat()}"

    @property
    def stem(self) -> str:
        """The common prefix of the run's output names."""
        return output_stem(self.phrase, self.name)

    @property
    def number(self) -> int:
        """The run number, derived from `end` if `run_no` is not set."""
        return int(as_utc(self.end).timestamp()) if self.run_no is None else self.run_no


@dataclass(frozen=True)
class RunOutcome:
    """Result of an ingestion run, with status 'published', 'no_data' or 'failed'."""

    request: RunRequest
    status: str
    report: QualityReport
    mark_before: datetime
    mark_after: datetime

    @property
    def landed_count(self) -> int:
        """The number of records written to bronze."""
        return self.report.clean_count if self.status == PUBLISHED else 0


class QualityGateError(RuntimeError):
    """Raised when the rejection rate exceeds the limit.

    Rejected records are quarantined, nothing is published and the watermark is unchanged.
    """

    def __init__(self, outcome: RunOutcome):
        report, request = outcome.report, outcome.request
        super().__init__(
            f"run {request.name} rejected {report.rejected_count} of {report.total_input} "
            f"records, more than the limit of {request.max_rejection_rate:.1%}"
        )
        self.outcome = outcome


def ingest(lake: Lake, feed: DataFrame, request: RunRequest) -> RunOutcome:
    """Ingest one batch of feed records. Raises QualityGateError if the quality gate fails."""
    outcome = land_batch(lake, feed, request)
    _record_outcome(lake, outcome)
    if outcome.status == FAILED:
        raise QualityGateError(outcome)
    if outcome.status == PUBLISHED:
        lake.marks.advance(request.phrase, request.name, outcome.mark_after)
    return outcome


def backfill(lake: Lake, feed: DataFrame, phrase: str, since: datetime) -> RunOutcome:
    """Reset the phrase's watermark to `since` and ingest all records up to its previous value.

    Raises QualityGateError if the quality gate fails, leaving the watermark at `since`.
    """
    end = lake.marks.read(phrase)
    lake.marks.store(phrase, since)
    run_id = f"backfill__{as_utc(since).isoformat()}__{end.isoformat()}"
    return ingest(
        lake, feed, RunRequest(phrase, end, None, take_undated=False, run_id=run_id)
    )


@stage_scope()
def land_batch(lake: Lake, feed: DataFrame, request: RunRequest) -> RunOutcome:
    """Quarantine rejected records and publish the valid ones if the quality gate passes.

    This step is idempotent. An attempt that publishes nothing clears the bronze output of an
    earlier attempt, unless that attempt advanced the watermark: no later run would ingest those
    records again.
    """
    watermark = lake.marks.start_of_run(request.phrase, request.name)
    batch = stage_batch(feed, request, watermark)
    if batch.row_count:
        outcome = _validate_and_publish(lake, batch.rows, request, watermark)
    else:
        lake.rejected.write_empty(request.stem + QUARANTINE_ENDING)
        outcome = RunOutcome(request, NO_DATA, QualityReport(), watermark, watermark)
    if outcome.status != PUBLISHED and not lake.marks.has_finished(
        request.phrase, request.name
    ):
        lake.bronze.write_empty(request.stem + BRONZE_ENDING)
    return outcome


def stage_batch(feed: DataFrame, request: RunRequest, watermark: datetime) -> Staged:
    """Stage the records in the run's window, adding `run_no` and applying the batch size limit."""
    window_df = scan_window(
        feed, request.phrase, watermark, request.end, request.take_undated
    )
    staged = Staged(window_df.withColumn("run_no", lit(request.number).cast("bigint")))
    if not 0 < (request.max_results or 0) < staged.row_count:
        return staged
    exempt_minute = watermark if request.drain_mark_minute else None
    with staged:
        return Staged(
            take_oldest_records(staged.rows, request.max_results, exempt_minute)
        )


def read_run_log(lake: Lake) -> DataFrame:
    """Return one row per completed run attempt, with its status, quality report and watermarks."""
    count_fields = ", ".join(
        f"{name} bigint" for name in (*REPORT_COUNT_COLUMNS, "landed_count")
    )
    return _get_run_journal(lake).read(
        f"run_id string, phrase string, run_end timestamp, status string, {count_fields}, "
        "mark_before timestamp, mark_after timestamp, finished_at timestamp"
    )


def _validate_and_publish(
    lake: Lake, batch_df: DataFrame, request: RunRequest, watermark: datetime
) -> RunOutcome:
    validated_df = quality.validate_records(batch_df)
    observed_df, observation = observe_metrics(
        validated_df,
        latest_clean=format_feed_timestamp(quality.max_valid_timestamp()),
        **quality.report_count_aggregates(),
    )
    lake.rejected.write(quality.rejected(observed_df), request.stem + QUARANTINE_ENDING)

    metrics = observation.get
    report = QualityReport(**{name: metrics[name] for name in REPORT_COUNT_COLUMNS})
    if not report.passes(request.max_rejection_rate):
        return RunOutcome(request, FAILED, report, watermark, watermark)
    if not report.clean_count:
        return RunOutcome(request, NO_DATA, report, watermark, watermark)
    delivered_at = lit(lake.marks.delivery_time(request.phrase, request.name))
    valid_df = quality.filter_valid_records(validated_df).withColumn(
        "delivered_at", delivered_at
    )
    lake.bronze.write(valid_df, request.stem + BRONZE_ENDING)
    new_watermark = datetime.fromisoformat(metrics["latest_clean"])
    return RunOutcome(request, PUBLISHED, report, watermark, new_watermark)


def _record_outcome(lake: Lake, outcome: RunOutcome) -> None:
    request = outcome.request
    log.info(
        "run %s of %r: %s, %s",
        request.name,
        request.phrase,
        outcome.status,
        outcome.report,
    )
    _get_run_journal(lake).append(
        {
            "run_id": request.name,
            "phrase": request.phrase,
            "run_end": as_utc(request.end).isoformat(),
            "status": outcome.status,
            **asdict(outcome.report),
            "landed_count": outcome.landed_count,
            "mark_before": outcome.mark_before.isoformat(),
            "mark_after": outcome.mark_after.isoformat(),
            "finished_at": now_iso(),
        }
    )


def _get_run_journal(lake: Lake) -> Journal:
    return Journal(lake.spark, lake.path("runs"))
