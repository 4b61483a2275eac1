"""Skew-aware many-to-one joins, for data where a single key may account for most rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
That does not hold when one side is an aggregate on the join key, which is the usual case here,
so hot keys are detected up front and salted. The choice of hot keys affects only partitioning,
never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from paperlake.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from paperlake.workspace import Staged

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent key values, detected once and reusable across joins."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    most_rows: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling, unless a known `row_count` is below the threshold."""
        threshold = HOT_KEY_ROWS.of(rows.sparkSession)
        if row_count is not None and row_count < threshold:
            return cls(tuple(keys))
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sampled = rows.sample(fraction=fraction, seed=0).groupBy(*keys)
        return cls.among(sampled.agg(ceil(count("*") / fraction).alias("_size")), keys)

    @classmethod
    def among(
        cls, key_counts: DataFrame, keys: Sequence[str], max_size: int | None = None
    ) -> "HotKeys":
        """Select hot keys from per-key row counts in `_size`, whose upper bound is `max_size`."""
        if max_size is not None and max_size < HOT_KEY_ROWS.of(key_counts.sparkSession):
            return cls(tuple(keys))
        top_keys = (
            key_counts.filter(col("_size") >= HOT_KEY_ROWS.of(key_counts.sparkSession))
            .select(xxhash64(*keys).alias("hash"), "_size")
            .orderBy(desc("_size"), "hash")
            .take(_MAX_HOT_KEYS)
        )
        max_key_rows = top_keys[0]["_size"] if top_keys else 0
        return cls(tuple(keys), tuple(row["hash"] for row in top_keys), max_key_rows)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, left-semi or left-anti join on the keys.

        Rows with a hot key are salted with a hash of `salt_by`, which keeps task retries
        deterministic. The matching row of `table` is replicated for each salt value.
        """
        if not self:
            return rows.join(table, list(self.keys), how)
        salted = self.salted(rows, salt_by)
        return salted.join(self.copied(table), [*self.keys, "_salt"], how).drop("_salt")

    def salted(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add a `_salt` column, which is 0 unless the row's key is hot."""
        salt_count = self._shares(rows.sparkSession)
        return rows.withColumn(
            "_salt", pmod(xxhash64(*salt_by), salt_count).cast("int")
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        salt_count = self._shares(table.sparkSession)
        return table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))

    def repartition(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Repartition by key, salting hot keys to spread them across partitions."""
        if not self:
            return rows.repartition(*self.keys)
        salt = pmod(xxhash64(*salt_by), self._shares(rows.sparkSession))
        return rows.repartition(*self.keys, salt)

    def _shares(self, spark: SparkSession) -> Column:
        return when(self.is_hot(), get_salt_count(spark)).otherwise(1)


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts per hot key. Using several per partition evens out the load."""
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count bound is within the threshold."""
    return (
        broadcast(table)
        if most_rows <= BROADCAST_ROWS.of(table.sparkSession)
        else table
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, salting the hot keys in `rows`.

    If `table_rows` is given and within the broadcast threshold, the table is broadcast instead.
    If `rows` is the output of a shuffle, pass the pre-shuffle DataFrame as `origin` so that hot
    key detection does not repeat the shuffle.
    """
    if table_rows is not None and table_rows <= BROADCAST_ROWS.of(rows.sparkSession):
        return rows.join(broadcast(table), list(keys), how)
    return HotKeys.find(rows if origin is None else origin, keys).join(
        rows, table, salt_by, how
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    least_size: int = 1,
    mostly_unique: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row without sending a hot key to one task, as a window would.

    The aggregates are null for null keys and for groups with fewer than `least_size` rows. The
    groups are staged, so if few reach that size the rows are not shuffled at all. The input is
    read twice.

    Partial aggregation does not reduce `mostly_unique` keys, so aggregating and joining back
    would shuffle all rows twice. In that mode a window shuffles them once, and only the hot keys
    are joined back.
    """
    if mostly_unique:
        return _with_window_aggregates(rows, keys, least_size, aggregates)
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    aggregated = rows.groupBy(*keys).agg(count("*").alias("_size"), *agg_exprs)
    groups = Staged(
        aggregated.filter(col("_size") >= least_size), largest=F.max("_size")
    )
    hot_keys = HotKeys.among(groups.rows, keys, groups.metrics["largest"] or 0)
    return hot_keys.join(rows, groups.rows, salt_by, "left").select(
        *rows.columns, *aggregates
    )


def _with_window_aggregates(
    rows: DataFrame, keys: Sequence[str], least_size: int, aggregates: dict[str, Column]
) -> DataFrame:
    """Add group aggregates with a window, using a broadcast join for the few hot keys."""
    group_size = count_if(expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)))
    window = Window.partitionBy(*keys)
    meets_min_size = group_size.over(window) >= max(least_size, 1)
    window_exprs = {
        name: when(meets_min_size, column.over(window))
        for name, column in aggregates.items()
    }
    hot_keys = HotKeys.find(rows, keys)
    if not hot_keys:
        return rows.withColumns(window_exprs)
    hot_rows = rows.filter(hot_keys.is_hot())
    other_rows = rows.filter(~hot_keys.is_hot())
    agg_exprs = [
        when(group_size >= least_size, column).alias(name)
        for name, column in aggregates.items()
    ]
    joined = hot_rows.join(
        broadcast(hot_rows.groupBy(*keys).agg(*agg_exprs)), list(keys), "left"
    )
    return other_rows.withColumns(window_exprs).unionByName(joined)
