"""A catalog table at a fixed location that is fully overwritten, with a log of every write.

All rows are stored in one partition and written with dynamic partition overwrite. Spark swaps in
the new files only once they are all complete, so readers still see the old data during a write
and after a failed one.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paperlake.sinks.journal import Journal, now_iso
from paperlake.workspace import observe_metrics

log = logging.getLogger(__name__)

_PARTITION, _CURRENT = "table_state", "current"
_HISTORY_SCHEMA = (
    "commit_no bigint, operation string, rows_written bigint, committed_at timestamp"
)


@dataclass(frozen=True)
class NamedTable:
    """An external Parquet table whose commit log is stored alongside its data."""

    spark: SparkSession
    location: str
    name: str

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return its new contents. Rows are counted during the write."""
        last_commit = self._journal.latest()
        commit_no = last_commit["commit_no"] + 1 if last_commit else 0
        observed_df, observation = observe_metrics(df)
        writer = observed_df.withColumn(_PARTITION, lit(_CURRENT)).write.partitionBy(
            _PARTITION
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._data, "overwrite"
        )
        if not observation.get["row_count"]:
            df.limit(0).write.parquet(self._current, mode="overwrite")
        commit = {
            "commit_no": commit_no,
            "operation": "overwrite",
            "rows_written": observation.get["row_count"],
            "committed_at": max(
                now_iso(), last_commit["committed_at"] if last_commit else ""
            ),
            "schema": df.schema.simpleString(),
        }
        self._journal.put(commit_no, commit)
        if last_commit and last_commit["schema"] != commit["schema"]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.register()
        log.info("replaced %s with %d rows", self.name, commit["rows_written"])
        return self.read()

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(self.name)

    def rows_written(self) -> int | None:
        """Return the latest commit's row count, or None if the table was never written."""
        commit = self._journal.latest()
        return commit["rows_written"] if commit else None

    def history(self) -> DataFrame:
        """Return one row per write, with its timestamp and row count."""
        return self._journal.read(_HISTORY_SCHEMA)

    def history_as_sql(self) -> str | None:
        """Return the history as a SQL query for use in a view definition."""
        return self._journal.as_sql(_HISTORY_SCHEMA)

    def register(self) -> None:
        """Point the catalog entry at the current data, creating the entry if it is missing."""
        commit = self._journal.latest()
        if not commit:
            return
        data_path = self._current
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :data", args={"data": data_path}
            )
        else:
            schema = StructType.fromDDL(commit["schema"])
            self.spark.catalog.createTable(self.name, data_path, "parquet", schema)

    @property
    def _data(self) -> str:
        return f"{self.location}/data"

    @property
    def _current(self) -> str:
        return f"{self._data}/{_PARTITION}={_CURRENT}"

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/writes")
