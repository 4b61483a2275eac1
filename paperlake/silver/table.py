"""The silver table and its read, merge and restore operations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    sequence,
    struct,
    to_json,
    when,
)

from paperlake.functions.records import has_paper_id, with_paper_key
from paperlake.lake import Lake
from paperlake.operators.merge import WhenMatched
from paperlake.operators.ranking import max_row_per_key
from paperlake.schema import RECORD_SCHEMA
from paperlake.silver.columns import (
    ARRIVAL_TYPE,
    SILVER_SCHEMA,
    STORED_COLUMNS,
    Precedence,
    from_stored,
    with_derived_columns,
)
from paperlake.sinks.batch_folder import BatchFolder
from paperlake.sinks.commits import Commit, Increment
from paperlake.sinks.keyed_table import KeyedTable
from paperlake.workspace import Staged, compute_metrics, stage_scope

SILVER_TABLE = "papers_silver"
_KEYLESS_SCHEMA = f"{RECORD_SCHEMA}, batch_id bigint, arrival {ARRIVAL_TYPE}"


@dataclass(frozen=True)
class SilverTable:
    """A table with one row per paper. Records without a paper id go to the `keyless` quarantine.

    If the table is named, every change refreshes the view registered under that name.
    """

    table: KeyedTable
    keyless: BatchFolder
    precedence: Precedence = Precedence.LAST_ARRIVAL

    @classmethod
    def of(
        cls, lake: Lake, precedence: Precedence = Precedence.LAST_ARRIVAL
    ) -> "SilverTable":
        """Return the lake's silver table, named `papers_silver`."""
        table = lake.keyed_table(SILVER_TABLE, ["paper_id"])
        return cls(table, lake.quarantine("keyless", _KEYLESS_SCHEMA), precedence)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        precedence: Precedence = Precedence.LAST_ARRIVAL,
    ) -> "SilverTable":
        """Return an unnamed silver table with its data and quarantine under `location`."""
        keyless = BatchFolder(spark, f"{location}/keyless", _KEYLESS_SCHEMA)
        return cls(KeyedTable(spark, location, ["paper_id"]), keyless, precedence)

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there are no commits."""
        return self.table.read_or_empty(SILVER_SCHEMA)

    def as_of(self, commit_no: int | range) -> DataFrame:
        """Read the snapshot at a commit, or the snapshots in a range, tagged with `commit_no`."""
        return self.table.read(commit_no)

    def add_columns(self, columns: Mapping[str, str]) -> Commit:
        """Add columns to the schema. Existing rows and incoming rows without them get nulls."""
        self.table.add_columns(columns)
        return self._announce()

    def adopt(self, papers: DataFrame) -> Commit:
        """Create the table from papers that already have a `paper_id`."""
        self.table.create(
            from_stored(papers),
            expected_rows=compute_metrics(papers.select())["row_count"],
        )
        return self._announce()

    def merge(self, incoming: DataFrame, load_id: Increment | str) -> Commit:
        """Upsert the incoming records in one commit, creating the table if it doesn't exist.

        `load_id` names the quarantine batch. An increment that is already committed is skipped,
        and merging the same records under a new name changes only their ingestion time. The input
        is read only once, because reading it may involve parsing.
        """
        increment = load_id if isinstance(load_id, Increment) else None
        if increment and self.table.has_taken(increment):
            return self._announce()
        with self._stage_winners(incoming) as deduped:
            metrics = {
                name: deduped.metrics[name] or 0 for name in ("rows_in", "rows_keyless")
            }
            self._set_keyless_aside(deduped, increment.name if increment else load_id)
            if increment:
                metrics["batch_id"] = increment.number
            self._upsert(deduped.rows.filter("paper_id != ''"), increment, metrics)
        return self._announce()

    @stage_scope()
    def merge_batches(self, incoming: DataFrame) -> None:
        """Merge each `batch_id` in its own commit, in order, skipping batches already committed.

        All batches are deduplicated in one pass and staged by batch, so the input is read once.
        The table is also read once, unless the records come from several sources. One row of
        counts per commit is collected to the driver.
        """
        flagged = incoming.withColumn("is_keyless", ~has_paper_id())
        staged = self._stage_winners(flagged, "batch_id", "is_keyless")
        batch_counts = staged.rows.groupBy("batch_id").agg(
            F.sum("copies").alias("rows_in"),
            expr("sum(if(is_keyless, copies, 0))").alias("rows_keyless"),
        )
        batch_name = concat(lit("batch-"), "batch_id")
        keyless = _explode_copies(staged.rows.filter("is_keyless"))
        self.keyless.write_each(keyless, batch_name, staged.rows.select(batch_name))

        counts = {
            Increment("batch", row.batch_id): row
            for row in sorted(batch_counts.collect())
        }
        pending = [
            increment for increment in counts if not self.table.has_taken(increment)
        ]
        deduped = staged.rows.filter("NOT is_keyless")
        matched_targets = None
        if len(pending) > 1 and staged.metrics["has_one_source"]:
            matched_targets = self._stage_rows_met(
                deduped.filter(col("batch_id") >= pending[0].number)
            )
        for increment in pending:
            batch_rows = deduped.filter(col("batch_id") == increment.number)
            batch_targets = (
                matched_targets.partition("batch_id", increment.number)
                if matched_targets
                else None
            )
            self._upsert(
                batch_rows,
                increment,
                counts[increment].asDict(),
                in_series=True,
                known=batch_targets,
            )
        self.table.register()

    def restore(self, commit_no: int) -> Commit:
        """Restore an earlier commit's snapshot. The restore is recorded as a new commit."""
        self.table.restore(commit_no)
        return self._announce()

    def undo_last_commit(self) -> Commit:
        """Roll back the latest commit by restoring the previous snapshot."""
        head = self.table.head()
        if head is None or head.commit_no == 0:
            raise LookupError(
                f"the table at {self.table.location} has no earlier state"
            )
        return self.restore(head.commit_no - 1)

    def history(self) -> DataFrame:
        """Return one row per commit, with its operation and row metrics."""
        metrics = col("metrics")
        metric_names = ("rows_in", "rows_keyless", "rows_inserted", "rows_updated")
        return self.table.history().select(
            "commit_no",
            metrics["batch_id"].alias("batch_id"),
            "operation",
            *(metrics[name].alias(name) for name in metric_names),
            "table_rows",
            "committed_at",
        )

    def _stage_winners(self, incoming: DataFrame, *partition_columns: str) -> Staged:
        """Deduplicate and stage the records, keeping one row per paper and per keyless record.

        `copies` counts the input rows that each row represents. Each combination of
        `partition_columns` is deduplicated separately and staged in its own partition.
        """
        # Group keyless rows by a hash of their full content so they don't form a hot key.
        content_hash = when(~has_paper_id(), md5(to_json(struct("*"))))
        rows = with_paper_key(
            incoming.withColumn("content", content_hash), keep_keyless=True
        )
        keys = [*partition_columns, "content", "paper_id"]
        source = col("arrival.source")
        return Staged(
            max_row_per_key(rows, keys, self.precedence.order, copies=count("*")),
            partition_by=partition_columns or None,
            rows_in=F.sum("copies"),
            rows_keyless=F.sum(when(isnotnull("content"), col("copies"))),
            has_one_source=every(source.isNotNull()) & (F.min(source) == F.max(source)),
        )

    def _stage_rows_met(self, deduped: DataFrame) -> Staged:
        """Stage, by `batch_id`, the version and arrival of any target row each record will match.

        Positions within one source are totally ordered. A paper's target row before a batch is
        therefore the highest-ranked record from earlier batches that supersedes the stored row,
        or the stored row itself if there is none.
        """
        head, stored = self.table.head(), self.read()
        if head and head.buckets:
            # The semi-join is pushed down to the buckets, so only matching rows are shuffled.
            stored = stored.join(deduped, "paper_id", "left_semi")
        precedence_fields = struct("version_no", "arrival")
        timeline = deduped.select(
            "paper_id", "batch_id", precedence_fields.alias("source")
        ).unionByName(
            stored.select("paper_id", precedence_fields.alias("target")),
            allowMissingColumns=True,
        )
        # The stored row has a null batch_id here, so it sorts first. Papers are unique per batch.
        paper_window = Window.partitionBy("paper_id").orderBy("batch_id")
        preceding_window = paper_window.rowsBetween(Window.unboundedPreceding, -1)
        supersedes_stored = isnotnull("source") & (
            isnull("target") | self.precedence.source_wins()
        )
        sort_key = struct(*(f"source.{name}" for name in self.precedence.order))
        top_prior_source = max_by("source", when(supersedes_stored, sort_key)).over(
            preceding_window
        )
        return Staged(
            timeline.withColumn("target", first("target").over(preceding_window))
            .withColumn("met", coalesce(top_prior_source, "target"))
            .filter("met IS NOT NULL")
            .select("batch_id", "paper_id", "met.*"),
            partition_by="batch_id",
        )

    def _set_keyless_aside(self, deduped: Staged, batch_name: str) -> None:
        if deduped.metrics["rows_keyless"]:
            self.keyless.write(
                _explode_copies(deduped.rows.dropna(subset="content")), batch_name
            )
        else:
            self.keyless.write_empty(batch_name)

    def _upsert(
        self,
        deduped: DataFrame,
        increment: Increment | None,
        metrics: dict[str, int],
        in_series: bool = False,
        known: DataFrame | None = None,
    ) -> None:
        head = self.table.head()
        extra_columns = (
            name if name in deduped.columns else lit(None).cast(data_type).alias(name)
            for name, data_type in (head.columns if head else {}).items()
            if name not in STORED_COLUMNS
        )
        self.table.merge(
            with_derived_columns(deduped).select(*STORED_COLUMNS, *extra_columns),
            WhenMatched(update_if=self.precedence.source_wins()),
            expected_rows=metrics["rows_in"],
            increment=increment,
            metrics=metrics,
            in_series=in_series,
            known=known,
        )

    def _announce(self) -> Commit:
        self.table.register()
        return self.table.head()


def _explode_copies(rows: DataFrame) -> DataFrame:
    return rows.select("*", explode(sequence(lit(1), "copies")))
