"""Append-only log of small JSON entries. Writing an entry is the atomic step of every commit."""

import json
from bisect import bisect_left
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paperlake import files


class ConcurrentWriteError(RuntimeError):
    """Another writer added the entry first. Nothing was committed, so the job is safe to retry."""


def now_iso() -> str:
    """Return the current UTC time as a fixed-width ISO 8601 string that sorts chronologically."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


@dataclass(frozen=True)
class Journal:
    """A log stored as one file per entry, numbered consecutively from 0."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Return the entry count, using exponential search to avoid a directory listing."""
        upper_bound = 0
        while not self._is_free(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=self._is_free
        )

    def entry(self, entry_no: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/{_entry_file_name(entry_no)}")
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        entry_count = len(self)
        return self.entry(entry_count - 1) if entry_count else None

    def put(self, entry_no: int, entry: dict[str, Any]) -> None:
        """Write an entry that depends on the previous one. Fails if `entry_no` already exists."""
        payload = json.dumps(entry, ensure_ascii=False)
        try:
            files.write_file_exclusive(
                self.spark, self.folder, _entry_file_name(entry_no), payload
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} already has entry {entry_no}"
            ) from error

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry at the next available number, retrying on write conflicts."""
        for entry_no in count(len(self)):
            with suppress(ConcurrentWriteError):
                self.put(entry_no, entry)
                return

    def read(self, schema: str) -> DataFrame:
        """Read all entries as a DataFrame."""
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        return self.spark.read.schema(schema).json(paths)

    def as_sql(self, schema: str) -> str | None:
        """Return a view query over all current and future entries, or None if there are none."""
        if self._is_free(0):
            return None
        relation = "text.`{}`".format(self.folder.replace("`", "``"))
        return f"SELECT inline(array(from_json(value, '{schema}'))) FROM {relation}"

    def _is_free(self, entry_no: int) -> bool:
        return not files.exists(
            self.spark, f"{self.folder}/{_entry_file_name(entry_no)}"
        )


def _entry_file_name(entry_no: int) -> str:
    return f"{entry_no:012d}.json"
