"""Triage of invalid records: recovery tracking, date repair and sampling for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from paperlake.functions.records import REASON_INVALID_DATE
from paperlake.functions.text import has_text, trim_whitespace
from paperlake.functions.times import TIME_PATTERN, format_feed_timestamp
from paperlake.ingest.quality import (
    filter_valid_records,
    rejected,
    with_validation_errors,
)
from paperlake.lake import Lake
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import HotKeys
from paperlake.workspace import Staged, materialize

# ISO 8601 variants from other systems: a date with optional time, fractional seconds and offset.
_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"


def trace_recovery(records: DataFrame) -> DataFrame:
    """Match each invalid record to the first valid one with its id and assign a recovery status."""
    validated = with_validation_errors(records)
    first_valid = (
        filter_valid_records(validated)
        .groupBy("id")
        .agg(F.min(struct("run_no", "record_no")).alias("sound"))
    )
    invalid = Staged(rejected(validated).select("record_no", "run_no", "id"))
    hot_keys = HotKeys.find(invalid.rows, ["id"], invalid.row_count)
    status = (
        when(~has_text("id"), "no_id")
        .when(isnull("sound"), "outstanding")
        .when(col("sound.run_no") > col("run_no"), "recovered")
        .otherwise("already_had")
    )
    return hot_keys.join(invalid.rows, first_valid, ["record_no"], "left").select(
        "record_no",
        "run_no",
        "id",
        status.alias("status"),
        col("sound.record_no").alias("sound_record_no"),
        col("sound.run_no").alias("sound_run_no"),
    )


def normalize_timestamp(text: Column | str) -> Column:
    """Convert an ISO 8601 string to the feed's UTC format, returning null if it is invalid."""
    trimmed = trim_whitespace(text)

    def extract_group(index: int) -> Column:
        return nullif(regexp_extract(trimmed, _ISO_TIMESTAMP_PATTERN, index), lit(""))

    time_of_day = coalesce(extract_group(2), lit("00:00:00"))
    offset = coalesce(extract_group(3), lit("Z"))
    ts = concat(extract_group(1), lit("T"), time_of_day, offset).try_cast("timestamp")
    # Applying the offset can push the timestamp outside the years 0001 to 9999.
    return regexp_substr(format_feed_timestamp(ts), lit(TIME_PATTERN))


def repair_dates(lake: Lake, records: DataFrame, batch_name: str) -> DataFrame:
    """Repair records whose only error is the date, write them to bronze and return all attempts.

    Records that can't be repaired stay in quarantine. Both outputs are named after `batch_name`.
    """
    attempts = materialize(
        with_validation_errors(records)
        .filter(col("rejection_reason") == REASON_INVALID_DATE)
        .withColumn("repaired_published", normalize_timestamp("published"))
    ).withColumn("released", isnotnull("repaired_published"))
    lake.rejected.write(attempts.filter("NOT released"), f"{batch_name}_rejected.json")
    repaired = attempts.filter("released").withColumn(
        "published", col("repaired_published")
    )
    lake.bronze.write(repaired, f"{batch_name}.json")
    return attempts.select(
        "record_no", "id", "published", "repaired_published", "released"
    )


def sample_invalid_records(
    records: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Take a uniform sample of up to `size` records per rejection reason.

    Records are ordered by a seeded hash of `record_no`, so the sample doesn't depend on storage
    layout or partitioning.
    """
    invalid = rejected(with_validation_errors(records)).select(
        "record_no", "id", "rejection_reason"
    )
    reason_counts = invalid.groupBy("rejection_reason").agg(
        count("*").alias("reason_size")
    )
    order_cols = [xxhash64(lit(seed), "record_no"), "record_no"]
    sampled = top_n_per_group(
        invalid, ["rejection_reason"], order_cols, size, "draw_no"
    )
    return sampled.join(reason_counts, "rejection_reason").select(
        "rejection_reason", "draw_no", "record_no", "id", "reason_size"
    )
