"""Incremental updates to the trends table, merging only the groups whose count changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct

from paperlake.functions.times import parse_feed_timestamp, year_month
from paperlake.gold.tables import TREND_KEYS, category_trends
from paperlake.lake import Lake
from paperlake.operators.merge import WhenMatched, sum_on_match
from paperlake.silver.changes import compute_transitions
from paperlake.silver.columns import with_derived_columns
from paperlake.sinks.commits import Increment
from paperlake.sinks.keyed_table import KeyedTable
from paperlake.workspace import Staged

_COUNT_COLUMNS = ("paper_count", "unique_papers")


def get_live_trends_table(lake: Lake) -> KeyedTable:
    """Return the live trends table. Undated papers are grouped under a null month."""
    return lake.keyed_table("live_category_trends", TREND_KEYS, null_keys=True)


def compute_count_deltas(
    transitions: DataFrame, old: Column, new: Column, *keys: str
) -> DataFrame:
    """Compute each group's net `count_change`: -1 for a paper's old group, +1 for its new one.

    A group is a struct of month and category. Groups with a null category are excluded.
    """
    row_deltas = array(
        struct(old.alias("group"), lit(-1).alias("step")),
        struct(new.alias("group"), lit(1).alias("step")),
    )
    return (
        transitions.select(*keys, inline(row_deltas))
        .select(*keys, "group.*", "step")
        .filter("primary_category IS NOT NULL")
        .groupBy(*keys, *TREND_KEYS)
        .agg(F.sum("step").alias("count_change"))
        .filter("count_change != 0")
    )


def apply_count_deltas(
    trends: KeyedTable, deltas: DataFrame, increment: Increment
) -> None:
    """Idempotently add the deltas to the stored counts, deleting groups that reach zero."""
    source = deltas.withColumns({name: col("count_change") for name in _COUNT_COLUMNS})
    if not trends.exists():
        source = source.select(*TREND_KEYS, *_COUNT_COLUMNS)
    totals = sum_on_match(*_COUNT_COLUMNS)
    when_matched = WhenMatched(values=totals, delete_if=totals["paper_count"] == 0)
    trends.merge(source, when_matched, increment=increment)


def update_trends(
    trends: KeyedTable, bronze: DataFrame, stored: DataFrame
) -> DataFrame:
    """Update the trends to reflect merging bronze into the stored papers, one commit per batch.

    The table is initialized from the stored papers if it doesn't exist, and batches that were
    already applied are skipped. Returns all deltas applied so far, each with its resulting count.
    """
    if not trends.exists():
        trends.create(category_trends(with_derived_columns(stored)))

    def group_key(state: str) -> Column:
        month = year_month(parse_feed_timestamp(f"{state}.published")).alias(
            "year_month"
        )
        return struct(month, f"{state}.primary_category")

    transitions = compute_transitions(bronze, stored, ["published", "primary_category"])
    deltas = compute_count_deltas(
        transitions, group_key("old"), group_key("new"), "batch_id"
    )
    with Staged(deltas, "batch_id", batch_ids=collect_set("batch_id")) as staged:
        for batch_id in sorted(staged.metrics["batch_ids"]):
            batch_deltas = staged.rows.filter(col("batch_id") == batch_id)
            apply_count_deltas(trends, batch_deltas, Increment("batch", batch_id))
    applied = trends.changes(1, "batch_id bigint, count_change bigint")
    return applied.select("batch_id", *TREND_KEYS, "count_change", "paper_count")
