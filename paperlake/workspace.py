"""Staging of intermediate results so that they survive executor loss.

Lineage is truncated by writing Parquet to the directory set in `spark.checkpoint.dir`. Writing a
table also gives the planner accurate size statistics, so a later join is broadcast only when the
table really is small.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from paperlake.files import TempFolder, exists
from paperlake.settings import HOT_KEY_ROWS, temporarily

# Makes Spark delete an action's shuffle files when it ends, without waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paperlake-"))
    return sc.getCheckpointDir()


@contextmanager
def stage_scope() -> Iterator[None]:
    """On exit, release all data staged within the scope, including by any operators called.

    Use it around work that ends in writes. A DataFrame used after the scope exits must not depend
    on anything staged within it.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `row_count` and `metrics` during the next action."""
    observation = Observation()
    all_metrics = {"row_count": count("*"), **metrics}
    aggregates = [column.alias(name) for name, column in all_metrics.items()]
    return rows.observe(observation, *aggregates), observation


def compute_metrics(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute `row_count` and the given aggregates in a single job without a shuffle."""
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get


class Staged:
    """A DataFrame written to the shared folder, with metrics collected during the write."""

    def __init__(
        self,
        rows: DataFrame,
        partition_by: str | Sequence[str] | None = None,
        **metrics: Column,
    ):
        spark = rows.sparkSession
        self._folder = TempFolder(spark, get_shared_folder(spark), "staged")
        if scope := _active_scope.get():
            scope.callback(self.release)
        observed_df, observation = observe_metrics(rows, **metrics)
        observed_df.write.parquet(self._folder.location, partitionBy=partition_by)
        self.metrics: dict[str, Any] = observation.get
        self.row_count: int = self.metrics["row_count"]
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.location)

    @property
    def compact(self) -> DataFrame:
        """The rows, coalesced to one partition if few, so that grouping them needs no shuffle.

        Intended for narrow rows, since only the row count is checked.
        """
        is_small = self.row_count < HOT_KEY_ROWS.of(self.rows.sparkSession)
        return self.rows.coalesce(1) if is_small else self.rows

    def partition(self, column: str, value: int) -> DataFrame:
        """Read one partition, without the partition column.

        Unlike a filter, this gives the planner the size of that partition alone.
        """
        spark = self.rows.sparkSession
        partition_path = f"{self._folder.location}/{column}={value}"
        paths = [partition_path] if exists(spark, partition_path) else []
        return spark.read.schema(self.rows.drop(column).schema).parquet(*paths)

    @staticmethod
    def union(stages: Sequence["Staged"]) -> DataFrame:
        """Read any number of staged results with the same schema in a single scan."""
        first_df = stages[0].rows
        paths = (stage._folder.location for stage in stages)
        return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)

    def release(self) -> None:
        """Delete the staged files. No pending computation may depend on them."""
        self._folder.remove()

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and return a DataFrame that reads the staged copy."""
    return Staged(rows).rows


def stage_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], **metrics: Column
) -> Staged:
    """Stage the result of `build_df`, then delete its intermediate staged and shuffle files."""
    outer_scope = _active_scope.get()
    with temporarily(spark, _SHUFFLE_CLEANUP_KEY, "true"), stage_scope():
        rows = build_df()
        _active_scope.set(outer_scope)
        return Staged(rows, **metrics)
