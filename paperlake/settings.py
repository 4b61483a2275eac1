"""Library-specific Spark settings. They tune how work is distributed and never affect results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that is read from the session config on every access."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the setting's value in the given session."""
        return int(spark.conf.get(self.name, str(self.default)))


@contextmanager
def temporarily(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it.

    The override is reference counted: if threads share the session, the last to exit unsets it.
    """
    key = spark, name
    with _ref_counts_lock:
        owns_override = _ref_counts[key] > 0 or spark.conf.get(name, None) is None
        if owns_override:
            _ref_counts[key] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _ref_counts_lock:
            _ref_counts[key] -= owns_override
            if not _ref_counts[key]:
                del _ref_counts[key]
                if owns_override:
                    spark.conf.unset(name)


# Row count at which a key is considered hot and is salted across several tasks.
HOT_KEY_ROWS = IntSetting("spark.paperlake.hotKeyRows", 50_000)

# Maximum known row count at which a narrow table is broadcast.
BROADCAST_ROWS = IntSetting("spark.paperlake.broadcastRows", 200_000)

# Rows per bucket of a keyed table. A table smaller than one bucket is not bucketed.
BUCKET_ROWS = IntSetting("spark.paperlake.bucketRows", 1_000_000)

# Input bytes per cluster core for one streaming micro-batch.
INCREMENT_BYTES = IntSetting("spark.paperlake.incrementBytes", 256 * 2**20)

# Tables up to this size per core are repartitioned across all cores before expensive per-row work.
SPREAD_BYTES = IntSetting("spark.paperlake.spreadBytes", 16 * 2**20)

# Number of graph edges that a task holds in memory at a time.
TASK_EDGES = IntSetting("spark.paperlake.taskEdges", 1_000_000)

# Number of narrow rows that a task sorts or groups when rows fan out after a shuffle.
TASK_ROWS = IntSetting("spark.paperlake.taskRows", 500_000)
