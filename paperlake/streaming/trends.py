"""Monthly category counts, maintained incrementally from the bronze stream.

A revised paper must be retracted from its old group, which a streaming count cannot express.
Instead, a narrow table stores each paper's current group, and the changes from each merge into
that table are applied to the counts as deltas.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from paperlake.functions.records import with_paper_key, published_ts
from paperlake.functions.times import year_month
from paperlake.gold.live_trends import (
    apply_count_deltas,
    compute_count_deltas,
    get_live_trends_table,
)
from paperlake.gold.tables import TRENDS_SCHEMA
from paperlake.lake import Lake
from paperlake.operators.merge import WhenMatched
from paperlake.operators.ranking import max_row_per_key
from paperlake.sinks.commits import Increment
from paperlake.streaming.runner import drain


def track_trends(lake: Lake, bronze_stream: DataFrame) -> DataFrame:
    """Process a bronze stream in any arrival order and return the trends table."""
    groups_table = lake.keyed_table("paper_groups", ["paper_id"])
    trends_table = get_live_trends_table(lake)
    month = year_month(published_ts()).alias("year_month")
    paper_groups = with_paper_key(bronze_stream).select(
        "paper_id",
        struct("batch_id", "version_no", "row_no").alias("rank"),
        struct(month, "primary_category").alias("new_group"),
    )
    null_group = lit(None).cast(paper_groups.schema["new_group"].dataType)
    update_if_newer = WhenMatched(
        update_if=col("source.rank") > col("target.rank"),
        values={"old_group": col("target.new_group")},
    )

    def update_counts(batch_df: DataFrame, increment: Increment) -> None:
        latest = max_row_per_key(batch_df, ["paper_id"], ["rank"]).withColumn(
            "old_group", null_group
        )
        # On replay, this returns the commit made before the crash, whose changes are still valid.
        commit = groups_table.merge(latest, update_if_newer, increment=increment)
        group_changes = groups_table.changes(commit.commit_no)
        deltas = compute_count_deltas(group_changes, col("old_group"), col("new_group"))
        apply_count_deltas(trends_table, deltas, increment)

    drain(paper_groups, lake.progress("category_trends"), update_counts)
    return trends_table.read_or_empty(TRENDS_SCHEMA)
