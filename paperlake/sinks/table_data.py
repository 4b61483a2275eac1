"""Merge-on-read Parquet storage for a keyed table: a base snapshot plus change sets.

Data directories are uniquely named and immutable. Large snapshots are bucketed by key, so reads
and merges shuffle only the changes.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from paperlake.operators.merge import DELETED, INSERTED, UPDATED
from paperlake.settings import BUCKET_ROWS
from paperlake.sinks.commits import Commit
from paperlake.workspace import observe_metrics

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 100_000
_MAX_CHANGE_SETS = 1_000

_CURRENT_ROWS_SQL = """
    WITH changes AS (SELECT * FROM {changes})
    SELECT {hint} {columns} FROM {snapshot} AS target
    LEFT ANTI JOIN changes AS source ON {same_key} AND source.merge_action <> 'inserted'
    UNION ALL
    SELECT {columns} FROM ({latest_changes}) WHERE merge_action <> 'deleted'
"""
# The extra hash gives the two sides of the union different partitioning. Otherwise Spark 4.1
# would skip the next shuffle on the keys, even though such a union can lose its partitioning.
_LATEST_CHANGES_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY {keys}, xxhash64({keys}) ORDER BY commit_no DESC
        ) AS _age
        FROM changes
    ) WHERE _age = 1
"""
# A row is valid from the commit that wrote it until the next change to its key. The hash join's
# build side holds only the snapshot keys that changed, so it is bounded by the bucket size.
_ROWS_BY_COMMIT_SQL = """
    WITH changes AS (SELECT * FROM {changes}),
    replaced AS (
        SELECT {keys}, min(commit_no) AS _until FROM changes
        GROUP BY {keys} HAVING NOT min_by(merge_action = 'inserted', commit_no)
    ),
    written AS (
        SELECT *, lead(commit_no) OVER (
            PARTITION BY {keys}, xxhash64({keys}) ORDER BY commit_no
        ) AS _until
        FROM changes
    ),
    periods AS (
        SELECT /*+ SHUFFLE_HASH(source) */ target.*, {first} AS _since, source._until
        FROM {snapshot} AS target LEFT JOIN replaced AS source ON {same_key}
        UNION ALL
        SELECT {columns}, greatest(commit_no, {first}), _until
        FROM written WHERE merge_action <> 'deleted'
    )
    SELECT {columns}, explode(sequence(_since, coalesce(_until - 1, {last}))) AS commit_no
    FROM periods WHERE _until IS NULL OR _until > _since
"""


@dataclass(frozen=True)
class TableData:
    """Reads and writes data files. Writes return a new state that takes effect once committed."""

    spark: SparkSession
    folder: str
    catalog_prefix: str

    def rows(self, state: Commit, first_commit_no: int | None = None) -> DataFrame:
        """Read the table as of the given state.

        With `first_commit_no`, return the rows as of every commit from that one through `state`,
        with a `commit_no` column. Commits after the first must only have added change sets.
        """
        if state.buckets:
            snapshot_df = self.spark.table(self._bucketed_snapshot(state))
        else:
            snapshot_df = self.spark.read.schema(state.schema).parquet(
                self._path(state.snapshot)
            )
        if not state.change_sets and first_commit_no is None:
            return snapshot_df
        query = _build_current_rows_sql(
            state, "{snapshot}", "{changes}", first_commit_no
        )
        changes_df = self.changes(state.schema, state.change_sets)
        return self.spark.sql(query, snapshot=snapshot_df, changes=changes_df)

    def rows_as_sql(self, state: Commit) -> str:
        """Return a SQL query for the table as of `state`, for use in a view definition."""
        snapshot_sql = (
            self._bucketed_snapshot(state)
            if state.buckets
            else self._scan(state.snapshot)
        )
        # A snapshot's change sets are partitions of one directory, which may hold uncommitted ones.
        committed_ids = ", ".join(
            f"'{name.rpartition('=')[2]}'" for name in state.change_sets
        )
        changes_sql = f"{self._scan(_changes_folder(state))} WHERE change_set IN ({committed_ids})"
        return _build_current_rows_sql(state, snapshot_sql, changes_sql)

    def changes(self, schema: str, change_sets: Sequence[str]) -> DataFrame:
        """Read the given change sets, including `merge_action` and `commit_no`."""
        reader = self.spark.read.schema(
            f"{schema}, merge_action string, commit_no bigint"
        )
        return reader.parquet(*map(self._path, change_sets))

    def add_changes(self, state: Commit, changes_df: DataFrame) -> Commit:
        """Write a change set for the next commit, recording row counts per action as metrics."""
        change_set = f"{_changes_folder(state)}/change_set=set_{uuid.uuid4().hex}"
        action_col = col("merge_action")
        observed_df, observation = observe_metrics(
            changes_df.withColumn("commit_no", lit(state.commit_no + 1).cast("bigint")),
            **{
                f"rows_{action}": count_if(action_col == action)
                for action in (INSERTED, UPDATED, DELETED)
            },
        )
        observed_df.write.parquet(self._path(change_set))
        counts = dict(observation.get)
        rows_written = counts.pop("row_count")
        return replace(
            state,
            change_sets=[*state.change_sets, change_set],
            table_rows=state.table_rows
            + counts["rows_inserted"]
            - counts["rows_deleted"],
            changed_rows=state.changed_rows + rows_written,
            metrics=counts,
        )

    def add_snapshot(self, state: Commit, df: DataFrame, expected_rows: int) -> Commit:
        """Write `df` as a full snapshot, deriving the bucket count from `expected_rows`."""
        name = f"snapshot_{uuid.uuid4().hex}"
        num_buckets = self._bucket_count(expected_rows)
        if num_buckets:
            observed_df, observation = observe_metrics(
                df.repartition(num_buckets, *state.keys)
            )
            writer = observed_df.write.bucketBy(num_buckets, *state.keys).sortBy(
                *state.keys
            )
            writer.saveAsTable(
                self.catalog_prefix + name, "parquet", path=self._path(name)
            )
        else:
            observed_df, observation = observe_metrics(df)
            observed_df.write.parquet(self._path(name))
        return replace(
            state,
            snapshot=name,
            buckets=num_buckets,
            change_sets=[],
            table_rows=observation.get["row_count"],
            changed_rows=0,
        )

    def needs_snapshot(self, state: Commit, in_series: bool = False) -> bool:
        """Return whether the change sets should be compacted into a new snapshot.

        Compaction is due when multiple change sets cost more to read than a quarter of the table,
        which keeps its cost proportional to the rows changed. Opening a change set is estimated
        at 1/64 of a bucket. Merges in a series read few columns, so they defer compaction until
        the changes cost as much as the rest of the table.
        """
        bucket_rows = BUCKET_ROWS.of(self.spark)
        num_change_sets = len(state.change_sets)
        read_cost = state.changed_rows + num_change_sets * bucket_rows / 64
        exceeds_threshold = read_cost > max(state.table_rows, bucket_rows) / (
            2 if in_series else 4
        )
        return num_change_sets > 1 and (
            exceeds_threshold or num_change_sets >= _MAX_CHANGE_SETS
        )

    def _bucket_count(self, table_rows: int) -> int:
        """Return 0 for a small table, else at least one bucket per core (one task reads each)."""
        bucket_rows = BUCKET_ROWS.of(self.spark)
        if table_rows < bucket_rows:
            return 0
        num_cores = self.spark.sparkContext.defaultParallelism
        return min(max(math.ceil(table_rows / bucket_rows), num_cores), _MAX_BUCKETS)

    def _bucketed_snapshot(self, state: Commit) -> str:
        """Register the snapshot and return its name. Spark only uses buckets via the catalog."""
        table_name = self.catalog_prefix + state.snapshot
        key_columns = ", ".join(state.keys)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({state.schema}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {state.buckets} BUCKETS "
            "LOCATION :location",
            args={"location": self._path(state.snapshot)},
        )
        return table_name

    def _scan(self, name: str) -> str:
        return "parquet.`{}`".format(self._path(name).replace("`", "``"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _changes_folder(state: Commit) -> str:
    return f"{state.snapshot}_changes"


def _build_current_rows_sql(
    state: Commit,
    snapshot_sql: str,
    changes_sql: str,
    first_commit_no: int | None = None,
) -> str:
    """Build a query for the unchanged snapshot rows plus the latest change for every other key.

    With `first_commit_no`, the query returns those rows as of each commit from that one onward.
    """
    columns = ", ".join(f"`{name}`" for name in state.columns)
    if first_commit_no is not None:
        return _ROWS_BY_COMMIT_SQL.format(
            columns=columns,
            keys=", ".join(state.keys),
            snapshot=snapshot_sql,
            changes=changes_sql,
            same_key=state.same_key,
            first=first_commit_no,
            last=state.commit_no,
        )
    if not state.change_sets:
        return f"SELECT {columns} FROM {snapshot_sql}"
    latest_changes_sql = "SELECT * FROM changes"
    if len(state.change_sets) > 1:
        latest_changes_sql = _LATEST_CHANGES_SQL.format(keys=", ".join(state.keys))
    return _CURRENT_ROWS_SQL.format(
        # Hash join each bucket against the changed keys. Sorting its full rows would spill to disk.
        hint="/*+ SHUFFLE_HASH(source) */" if state.buckets else "",
        columns=columns,
        snapshot=snapshot_sql,
        changes=changes_sql,
        same_key=state.same_key,
        latest_changes=latest_changes_sql,
    )
