"""Batch validation rules, quality reports, and the quality gate that blocks bad batches.

A record is rejected for the first rule it fails: a blank required field, an invalid date, or an
id that duplicates an earlier valid record in the same run.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from paperlake.functions.records import (
    REASON_DUPLICATE,
    REASON_INVALID_DATE,
    REASON_MISSING_FIELDS,
    first_validation_error,
    published_ts,
)
from paperlake.operators.skew import HotKeys, broadcast_if_small
from paperlake.schema import get_feed_order_columns
from paperlake.workspace import Staged

# The default quality gate threshold, and the candidates compared by `evaluate_thresholds`.
DEFAULT_MAX_REJECTION_RATE = 0.2
CANDIDATE_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


@dataclass(frozen=True)
class QualityReport:
    """Record counts for a batch, with rejections broken down by reason."""

    total_input: int = 0
    clean_count: int = 0
    rejected_count: int = 0
    missing_fields: int = 0
    invalid_date: int = 0
    duplicate_in_batch: int = 0

    def passes(self, max_rejection_rate: float = DEFAULT_MAX_REJECTION_RATE) -> bool:
        """Return whether the batch is empty or its rejection rate is at or below the threshold."""
        return (
            not self.total_input
            or self.rejected_count / self.total_input <= max_rejection_rate
        )


REPORT_COUNT_COLUMNS = tuple(field.name for field in fields(QualityReport))


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add `rejection_reason` for the row-level rules only; null for valid records."""
    return records.withColumn("rejection_reason", first_validation_error())


def validate_records(records: DataFrame) -> DataFrame:
    """Add `rejection_reason` for all rules; null for valid records. Each `run_no` is one batch.

    An aggregation finds the first valid record per id, and only duplicated ids are joined back,
    so the rows of a heavily skewed id are never sorted in a single task.
    """
    return _with_rejection_reasons(
        records, _stage_dedup_stats(records, least_deliveries=2)
    )


def validate_and_count(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the output of `validate_records`, plus per-run counts and `latest_clean` timestamps.

    Both use the same staged statistics per run and id, so counting doesn't rescan the records.
    """
    dedup_stats = _stage_dedup_stats(records, least_deliveries=1)
    counts = dedup_stats.rows.groupBy("run_no").agg(
        F.sum("_size").alias("total_input"),
        F.count("first_sound").alias("clean_count"),
        (F.sum("_size") - F.count("first_sound")).alias("rejected_count"),
        F.max("clean_time").alias("latest_clean"),
    )
    return _with_rejection_reasons(records, dedup_stats), counts


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter("rejection_reason IS NULL").drop("rejection_reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their rejection reason."""
    return validated.filter("rejection_reason IS NOT NULL")


def report_count_aggregates() -> dict[str, Column]:
    """Return the quality report's aggregate expressions over validated records, keyed by name."""
    reason = col("rejection_reason")
    counts = {
        "total_input": F.count("*"),
        "clean_count": count_if(reason.isNull()),
        "rejected_count": F.count(reason),
        "missing_fields": count_if(reason.startswith(REASON_MISSING_FIELDS)),
        "invalid_date": count_if(reason == REASON_INVALID_DATE),
        "duplicate_in_batch": count_if(reason == REASON_DUPLICATE),
    }
    return {name: count.alias(name) for name, count in counts.items()}


def max_valid_timestamp() -> Column:
    """Return the aggregate expression for the next watermark.

    Compares parsed timestamps because unpadded dates don't sort correctly as strings.
    """
    return F.max(when(isnull("rejection_reason"), published_ts()))


def count_raw_records(records: DataFrame) -> DataFrame:
    """Compute each run's report counts in one pass, without resolving which duplicate to keep."""
    counts = report_count_aggregates()
    valid_id = when(isnull("rejection_reason"), col("id"))
    return (
        with_validation_errors(records)
        .groupBy("run_no")
        .agg(
            counts["total_input"],
            counts["missing_fields"],
            counts["invalid_date"],
            count_distinct(valid_id).alias("clean_count"),
        )
        .withColumn("rejected_count", expr("total_input - clean_count"))
        .withColumn(
            "duplicate_in_batch", expr("rejected_count - missing_fields - invalid_date")
        )
    )


def build_run_reports(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Join runs to their counts, adding `rejection_rate` and the quality gate result `passed`."""
    threshold = coalesce("max_rejection_rate", lit(DEFAULT_MAX_REJECTION_RATE))
    return (
        runs.join(counts, "run_no", "left")
        .fillna(0, [name for name in REPORT_COUNT_COLUMNS if name in counts.columns])
        .withColumn("rejection_rate", try_divide("rejected_count", "total_input"))
        .withColumn("passed", _passes_gate(threshold))
    )


def evaluate_thresholds(
    reports: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the runs that would fail and the valid records withheld, per phrase and threshold."""
    fails_gate = ~_passes_gate(col("trial_limit"))
    withheld_count = F.sum(when(fails_gate, col("clean_count")).otherwise(0))
    return (
        reports.withColumn("trial_limit", explode(lit(list(thresholds))))
        .groupBy("phrase", "trial_limit")
        .agg(
            F.count("*").alias("run_count"),
            count_if(fails_gate).alias("failed_runs"),
            withheld_count.alias("withheld_records"),
            try_divide(withheld_count, F.sum("clean_count")).alias("withheld_share"),
        )
    )


def _record_order_key(records: DataFrame) -> Column:
    order_cols = get_feed_order_columns(records)
    return struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])


def _stage_dedup_stats(records: DataFrame, least_deliveries: int) -> Staged:
    """Stage the row count (`_size`) and first valid record's order key and time, per run and id."""
    valid_order_key = when(isnull("rejection_reason"), _record_order_key(records))
    grouped = with_validation_errors(records).groupBy("run_no", "id")
    dedup_stats = grouped.agg(
        F.count("*").alias("_size"),
        F.min(valid_order_key).alias("first_sound"),
        min_by(published_ts(), valid_order_key).alias("clean_time"),
    )
    filtered_stats = dedup_stats.filter(col("_size") >= least_deliveries)
    return Staged(
        filtered_stats, largest=F.max("_size"), repeated=count_if(col("_size") > 1)
    )


def _with_rejection_reasons(records: DataFrame, dedup_stats: Staged) -> DataFrame:
    duplicate_ids = dedup_stats.rows.filter("_size > 1").drop("clean_time")
    hot_keys = HotKeys.among(
        duplicate_ids, ["run_no", "id"], dedup_stats.metrics["largest"] or 0
    )
    if not hot_keys:
        duplicate_ids = broadcast_if_small(
            duplicate_ids, dedup_stats.metrics["repeated"]
        )
    joined = hot_keys.join(
        with_validation_errors(records),
        duplicate_ids,
        get_feed_order_columns(records),
        "left",
    )
    is_duplicate = _record_order_key(records) > col("first_sound")
    reason = coalesce("rejection_reason", when(is_duplicate, REASON_DUPLICATE))
    return joined.select(*records.columns, reason.alias("rejection_reason"))


def _passes_gate(threshold: Column) -> Column:
    return coalesce(col("rejection_rate") <= threshold, lit(True))
