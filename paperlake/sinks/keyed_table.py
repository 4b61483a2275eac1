"""MERGE, history and restore for Parquet tables, which Spark does not support natively.

A merge joins its source to the table and writes only the changed rows. The journal entry is
written last and lists the active data directories, so commits are atomic for readers and a failed
job leaves the table unchanged. Each table supports only one writer at a time.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from paperlake.operators.merge import (
    DELETED,
    INSERTED,
    KEPT,
    REPLACE,
    WhenMatched,
    compute_merge_changes,
)
from paperlake.settings import BUCKET_ROWS
from paperlake.sinks.commits import Commit, Increment
from paperlake.sinks.journal import Journal, now_iso
from paperlake.sinks.table_data import TableData
from paperlake.workspace import Staged, materialize, stage_scope

log = logging.getLogger(__name__)

CREATE = "create"
MERGE = "merge"
RESTORE = "restore"
ADD_COLUMNS = "add_columns"

# Staging one full source row costs about as much as shuffling the keys of 40 rows.
_STAGING_COST = 40
_HISTORY_SCHEMA = (
    "commit_no bigint, operation string, committed_at timestamp, table_rows bigint, "
    "metrics map<string, bigint>"
)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table with one row per key.

    With `null_keys`, keys are compared with null-safe equality. Use this only for small tables,
    because Spark can't use bucketing for a null-safe join.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    name: str | None = None
    null_keys: bool = False

    @classmethod
    def find(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> "KeyedTable | None":
        """Load the table at `location` with its stored keys, or return None if it doesn't exist."""
        head = cls(spark, location, ()).head()
        return cls(spark, location, head.keys, name, head.null_keys) if head else None

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table doesn't exist yet."""
        entry = self._journal.latest()
        return Commit(**entry) if entry else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return len(self._journal) > 0

    def has_taken(self, increment: Increment) -> bool:
        """Return whether the increment was already applied, so that a merge would skip it."""
        head = self.head()
        return head is not None and head.includes(increment)

    def read(self, commit_no: int | range | None = None) -> DataFrame:
        """Read the table as of a commit (default: latest). Later commits don't affect the result.

        Given a range, return the table as of each commit in it, with a `commit_no` column.
        Any number of commits that share a snapshot are read together.
        """
        if not isinstance(commit_no, range):
            return self._data.rows(self._commit(commit_no))
        if not commit_no:
            raise ValueError("the range of commits to read is empty")
        dfs = (
            self._data.rows(group[-1], group[0].commit_no)
            for group in self._runs(commit_no)
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        head = self.head()
        return self._data.rows(head) if head else self.spark.createDataFrame([], schema)

    def history(self) -> DataFrame:
        """Return one row per commit, with its operation, timestamp and metrics."""
        return self._journal.read(_HISTORY_SCHEMA)

    def history_as_sql(self) -> str | None:
        """Return the history as a SQL query for use in a view definition."""
        return self._journal.as_sql(_HISTORY_SCHEMA)

    def changes(
        self, first_commit_no: int = 0, extra_columns: str | None = None
    ) -> DataFrame:
        """Read the change feed from `first_commit_no` onward, with `merge_action` and `commit_no`.

        Change sets retain merge source columns that are not in the table schema. Declare them in
        `extra_columns` to read them.
        """
        head = self._commit()
        commits = [
            self._commit(commit_no)
            for commit_no in range(first_commit_no, head.commit_no + 1)
        ]
        change_sets = [
            commit.change_sets[-1] for commit in commits if commit.operation == MERGE
        ]
        schema = f"{head.schema}, {extra_columns}" if extra_columns else head.schema
        changes_df = self._data.changes(schema, change_sets)
        if first_commit_no > 0:
            return changes_df
        initial_df = self.read(0).withColumns(
            {"merge_action": lit(INSERTED), "commit_no": lit(0)}
        )
        return changes_df.unionByName(initial_df, allowMissingColumns=True)

    def read_with_actions(self, commit_no: int) -> DataFrame:
        """Read the table as of a merge, with `merge_action` 'inserted', 'updated' or 'kept'."""
        commit = self._commit(commit_no)
        if commit.operation != MERGE:
            raise ValueError(
                f"commit {commit_no} of the table at {self.location} is no merge"
            )
        changes_df = self._data.changes(commit.schema, commit.change_sets[-1:]).drop(
            "commit_no"
        )
        previous_df = self.read(commit_no - 1).alias("target")
        unchanged_df = previous_df.join(
            changes_df.alias("source"), expr(commit.same_key), "left_anti"
        )
        return unchanged_df.withColumn("merge_action", lit(KEPT)).unionByName(
            changes_df.filter(col("merge_action") != DELETED)
        )

    def register(self) -> None:
        """Create or replace a view over the latest commit, if the table has a name."""
        if self.name and (head := self.head()):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS {self._data.rows_as_sql(head)}"
            )

    def create(
        self,
        df: DataFrame,
        *,
        expected_rows: int = 0,
        increment: Increment | None = None,
        metrics: Mapping[str, int] | None = None,
    ) -> Commit:
        """Create the table from rows with unique keys. `expected_rows` sets the bucket count."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.location} already")
        initial_state = Commit(dict(df.dtypes), list(self.keys), self.null_keys)
        state = self._data.add_snapshot(initial_state, df, expected_rows)
        row_counts = {
            "rows_inserted": state.table_rows,
            "rows_updated": 0,
            "rows_deleted": 0,
        }
        return self._publish(
            state, CREATE, {**(metrics or {}), **row_counts}, increment
        )

    @stage_scope()
    def merge(
        self,
        source_df: DataFrame,
        when_matched: WhenMatched = REPLACE,
        *,
        expected_rows: int = 0,
        increment: Increment | None = None,
        metrics: Mapping[str, int] | None = None,
        in_series: bool = False,
        known: DataFrame | None = None,
    ) -> Commit:
        """Upsert `source_df` into the table, creating the table if it doesn't exist.

        Args:
            source_df: One row per key, with at least the table's columns.
            when_matched: The action to apply to keys that already exist in the table.
            expected_rows: Estimated source row count, used only for planning. If omitted, a
                source that creates the table is counted first.
            increment: Idempotency key. The merge is skipped if it was already applied.
            metrics: Additional metrics to record in the history.
            in_series: Whether this is one of several consecutive merges, which compact less often.
            known: The table's current rows for the source keys, with the key columns and any
                columns that `when_matched` needs. Passing them avoids a table scan.
        """
        state = self.head()
        if state is None:
            if not expected_rows and not self.null_keys:
                staged = Staged(source_df)
                source_df = staged.rows
                expected_rows = staged.row_count
            return self.create(
                source_df,
                expected_rows=expected_rows,
                increment=increment,
                metrics=metrics,
            )
        if increment and state.includes(increment):
            return state
        _require_columns(source_df, state)
        if self._data.needs_snapshot(state, in_series):
            state = self._data.add_snapshot(
                state, self._data.rows(state), state.table_rows
            )

        target_df = self._data.rows(state)
        join_condition = expr(state.same_key)
        if known is not None:
            target_df = known
        elif state.table_rows >= max(
            BUCKET_ROWS.of(self.spark), _STAGING_COST * expected_rows
        ):
            # The semi-join is pushed down to the bucketed scan, so only matching rows are shuffled.
            source_df = materialize(source_df)
            target_df = target_df.alias("target").join(
                source_df.alias("source"), join_condition, "left_semi"
            )
        state = self._data.add_changes(
            state,
            compute_merge_changes(source_df, target_df, join_condition, when_matched),
        )
        return self._publish(
            state, MERGE, {**(metrics or {}), **state.metrics}, increment
        )

    def add_columns(self, columns: Mapping[str, str]) -> Commit:
        """Rewrite the table to add any missing `columns`, given as a name-to-type mapping."""
        state = self._commit()
        new_columns = {
            name: dtype for name, dtype in columns.items() if name not in state.columns
        }
        if not new_columns:
            return state
        df = self._data.rows(state).withColumns(
            {c: lit(None).cast(t) for c, t in new_columns.items()}
        )
        evolved_state = replace(state, columns=dict(df.dtypes))
        state = self._data.add_snapshot(evolved_state, df, state.table_rows)
        return self._publish(state, ADD_COLUMNS, {"columns_added": len(new_columns)})

    def restore(self, commit_no: int) -> Commit:
        """Restore the table to an earlier commit by writing a new metadata-only commit."""
        head = self._commit()
        target_commit = self._commit(commit_no)
        state = replace(
            target_commit, commit_no=head.commit_no, committed_at=head.committed_at
        )
        return self._publish(state, RESTORE, {"restored_commit_no": commit_no})

    def _publish(
        self,
        state: Commit,
        operation: str,
        metrics: dict[str, int],
        increment: Increment | None = None,
    ) -> Commit:
        """Commit `state`, which must still carry its parent commit's number and timestamp."""
        new_increments = {increment.writer: increment.number} if increment else {}
        commit = replace(
            state,
            commit_no=state.commit_no + 1,
            operation=operation,
            committed_at=max(now_iso(), state.committed_at),
            metrics=metrics,
            increments={**state.increments, **new_increments},
        )
        self._journal.put(commit.commit_no, asdict(commit))
        log.info(
            "commit %d of %s: %s, %s",
            commit.commit_no,
            self.location,
            operation,
            metrics,
        )
        return commit

    def _commit(self, commit_no: int | None = None) -> Commit:
        commit_count = len(self._journal)
        entry_no = commit_count - 1 if commit_no is None else commit_no
        if not commit_count:
            raise LookupError(f"there is no table at {self.location}")
        if not 0 <= entry_no < commit_count:
            raise LookupError(f"the table at {self.location} has no commit {entry_no}")
        return Commit(**self._journal.entry(entry_no))

    def _runs(self, commit_nos: range) -> list[list[Commit]]:
        """Group consecutive commits where each only adds a change set to the previous one."""
        groups, previous = [], None
        for commit in map(self._commit, commit_nos):
            if commit.operation != MERGE or previous != (
                commit.commit_no - 1,
                commit.snapshot,
            ):
                groups.append([])
            groups[-1].append(commit)
            previous = commit.commit_no, commit.snapshot
        return groups

    @property
    def _data(self) -> TableData:
        return TableData(
            self.spark, f"{self.location}/data", f"{self.name}_" if self.name else ""
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/commits")


def _require_columns(source_df: DataFrame, state: Commit) -> None:
    """Reject missing or mistyped source columns, which would null out data or break reads."""
    source_types = dict(source_df.dtypes)
    missing = [
        f"{name} {dtype}"
        for name, dtype in state.columns.items()
        if source_types.get(name) != dtype
    ]
    if missing:
        raise ValueError(
            f"the source of the merge lacks the columns {', '.join(missing)}"
        )
