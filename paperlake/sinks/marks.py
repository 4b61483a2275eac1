"""Watermarks tracking the latest submission time ingested into bronze for each search phrase."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paperlake import files
from paperlake.functions.times import (
    as_utc,
    parse_feed_timestamp,
    format_feed_timestamp,
)
from paperlake.sinks.journal import Journal, now_iso

# Start of the initial load for a phrase that has no watermark yet.
DEFAULT_WATERMARK = datetime(2024, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class WatermarkStore:
    """Stores watermarks in one journal per phrase, so runs for different phrases never conflict."""

    spark: SparkSession
    folder: str

    def read(self, phrase: str, default: datetime = DEFAULT_WATERMARK) -> datetime:
        """Return the stored watermark, or `default` if there is none.

        Storage errors propagate: treating them as a missing watermark would trigger a full reload.
        """
        entry = self._journal(phrase).latest()
        return (
            datetime.fromisoformat(entry["last_submitted_date"])
            if entry
            else as_utc(default)
        )

    def store(self, phrase: str, watermark: datetime) -> None:
        """Store the watermark and its update time. Rewinding it makes the next run re-read data."""
        watermark_iso = (
            as_utc(watermark).isoformat(timespec="seconds").replace("+00:00", "Z")
        )
        entry = {
            "phrase": phrase,
            "last_submitted_date": watermark_iso,
            "updated_at": now_iso(),
        }
        self._journal(phrase).append(entry)

    def start_of_run(self, phrase: str, run_id: str) -> datetime:
        """Return the start of the run's window: the watermark read by its first attempt.

        A rerun overwrites its batch, so starting from the watermark it already advanced would
        leave only the last minute of that batch.
        """
        return self._noted_once(phrase, run_id, "start", self.read(phrase))

    def delivery_time(self, phrase: str, run_id: str) -> datetime:
        """Return the run's first publish time, recording the current time on the first call."""
        return self._noted_once(phrase, run_id, "delivery", datetime.now(UTC))

    def has_finished(self, phrase: str, run_id: str) -> bool:
        """Return whether any attempt of the run has advanced the watermark."""
        return files.exists(self.spark, f"{self._notes(phrase, run_id)}/finish")

    def advance(self, phrase: str, run_id: str, watermark: datetime) -> None:
        """Store the watermark reached by a run. Replaying an old run doesn't rewind it."""
        current_watermark = self.read(phrase)
        if current_watermark != self.start_of_run(phrase, run_id):
            watermark = max(as_utc(watermark), current_watermark)
        self._noted_once(phrase, run_id, "finish", datetime.now(UTC))
        self.store(phrase, watermark)

    def adopt(self, watermarks_df: DataFrame, phrase: str) -> None:
        """Import the phrase's watermark from `watermarks_df`, if it contains a valid one."""
        watermark_col = format_feed_timestamp(
            parse_feed_timestamp("last_submitted_date")
        ).alias("text")
        row = (
            watermarks_df.filter(col("phrase") == phrase)
            .select(watermark_col)
            .dropna()
            .first()
        )
        if row:
            self.store(phrase, datetime.fromisoformat(row.text))

    def adopt_document(self, location: str, phrase: str) -> None:
        """Import the phrase's watermark from a JSON file, if its `last_submitted_date` is valid."""
        reader = self.spark.read.schema("last_submitted_date string, updated_at string")
        document_df = reader.json(location, multiLine=True, mode="FAILFAST")
        self.adopt(document_df.withColumn("phrase", lit(phrase)), phrase)

    def history(self, phrase: str) -> DataFrame:
        """Return every watermark stored for the phrase."""
        schema = "phrase string, last_submitted_date string, updated_at string"
        return self._journal(phrase).read(schema)

    def _journal(self, phrase: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{_to_file_name(phrase)}/history")

    def _noted_once(
        self, phrase: str, run_id: str, marker: str, timestamp: datetime
    ) -> datetime:
        """Write `timestamp` to the run's marker file if absent, and return the stored value."""
        run_dir = self._notes(phrase, run_id)
        if not files.exists(self.spark, f"{run_dir}/{marker}"):
            files.write_file_exclusive(
                self.spark, run_dir, marker, timestamp.isoformat()
            )
        return datetime.fromisoformat(
            files.read_text(self.spark, f"{run_dir}/{marker}")
        )

    def _notes(self, phrase: str, run_id: str) -> str:
        return f"{self.folder}/{_to_file_name(phrase)}/runs/{_to_file_name(run_id)}"


def _to_file_name(text: str) -> str:
    """Hash arbitrary text into a safe file name."""
    return hashlib.sha256(text.encode()).hexdigest()[:32]
