"""SQL MERGE (upsert) implemented as a join that computes the changes to apply to a target."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


@dataclass(frozen=True)
class WhenMatched:
    """The WHEN MATCHED clauses of a merge. By default the source row replaces the target row.

    Expressions refer to columns as `source.x` and `target.x`. `delete_if` is the delete condition,
    `update_if` is the update condition, and `values` overrides the source value of given columns.
    """

    update_if: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)
    delete_if: Column | None = None


REPLACE = WhenMatched()


def sum_on_match(*columns: str) -> dict[str, Column]:
    """Return `WhenMatched.values` expressions that sum the source and target values per column."""
    return {name: col(f"target.{name}") + col(f"source.{name}") for name in columns}


def compute_merge_changes(
    source: DataFrame,
    target: DataFrame,
    join_condition: Column,
    when_matched: WhenMatched,
) -> DataFrame:
    """Return the rows a merge writes, with their `merge_action`. Keys must be unique on each side."""
    is_new = isnull("_is_known")
    action = when(is_new, INSERTED)
    if when_matched.delete_if is not None:
        action = action.when(when_matched.delete_if, DELETED)
    action = action.when(
        lit(True) if when_matched.update_if is None else when_matched.update_if, UPDATED
    )

    def merge_column(name: str) -> Column:
        source_value = col(f"source.{name}")
        if name in when_matched.values:
            return (
                when(is_new, source_value)
                .otherwise(when_matched.values[name])
                .alias(name)
            )
        return source_value

    flagged_target = target.withColumn("_is_known", lit(True))
    return (
        source.alias("source")
        .join(flagged_target.alias("target"), join_condition, "left")
        .select(*map(merge_column, source.columns), action.alias("merge_action"))
        .filter("merge_action IS NOT NULL")
    )
