"""Storage layout of the data lake and catalog registration of its tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paperlake import files
from paperlake.schema import BRONZE_SCHEMA, REJECTED_SCHEMA
from paperlake.sinks.batch_folder import BatchFolder
from paperlake.sinks.keyed_table import KeyedTable
from paperlake.sinks.marks import WatermarkStore
from paperlake.sinks.named_table import NamedTable
from paperlake.workspace import get_shared_folder

DEFAULT_DATABASE = "paperlake"


@dataclass(frozen=True)
class Lake:
    """Entry point to a job's inputs, outputs and state. Nothing is written until first use."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> "Lake":
        """Open a new or existing lake and register its tables, as the catalog may not persist."""
        lake = cls(spark, files.qualify_path(spark, root), database)
        lake.register_tables()
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty scratch lake in the shared folder, to isolate a run from real data."""
        name = f"lake_{uuid.uuid4().hex[:16]}"
        return cls(
            spark, files.qualify_path(spark, f"{get_shared_folder(spark)}/{name}"), name
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> BatchFolder:
        """Valid records, one batch per run, stored as JSON arrays to match other producers."""
        return BatchFolder(
            self.spark, self.path("bronze"), BRONZE_SCHEMA, as_arrays=True
        )

    @property
    def rejected(self) -> BatchFolder:
        """Records that failed validation, with the rejection reason, one JSON batch per run."""
        return self.quarantine("rejected", REJECTED_SCHEMA)

    @property
    def marks(self) -> WatermarkStore:
        """The ingestion watermark for each search phrase."""
        return WatermarkStore(self.spark, self.path("marks"))

    def quarantine(self, category: str, schema: str) -> BatchFolder:
        """Return the quarantine folder for a category of invalid input."""
        return BatchFolder(self.spark, self.path("quarantine", category), schema)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path("progress", stream_name)

    def table(self, name: str) -> NamedTable:
        """Return a table that is fully overwritten on each write."""
        return NamedTable(self.spark, self.path("tables", name), self.qualified(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], null_keys: bool = False
    ) -> KeyedTable:
        """Return a table that is updated by merging on `keys`."""
        location = self.path("tables", name)
        return KeyedTable(self.spark, location, keys, self.qualified(name), null_keys)

    def qualified(self, name: str) -> str:
        """Return the qualified table name, creating the database if it does not exist."""
        self._create_database()
        return f"{self.database}.{name}"

    def register_tables(self) -> None:
        """Register each table at its latest commit, plus a `<name>_history` view of all commits."""
        self._create_database()
        for name in files.list_child_names(self.spark, self.path("tables")):
            table = self.table(name)
            keyed_table = KeyedTable.find(self.spark, table.location, table.name)
            (keyed_table or table).register()
            history_sql = (keyed_table or table).history_as_sql()
            if history_sql and not self.spark.catalog.tableExists(
                f"{table.name}_history"
            ):
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {table.name}_history AS {history_sql}"
                )

    def sql(self, sql_text: str, **parameters: object) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against the lake's database.

        Named parameter markers such as `:month` are bound to the matching keyword arguments.
        """
        self.register_tables()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql_text, args=parameters or None)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _create_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                args={"name": self.database, "location": self.path("tables")},
            )
