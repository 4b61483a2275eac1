"""Change data capture for bronze-to-silver merges, and the version history silver overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from paperlake.functions.records import with_paper_key, version_no
from paperlake.operators.ordered import after, before, with_running_aggregates
from paperlake.operators.ranking import max_row_per_key
from paperlake.schema import RECORD_FIELDS
from paperlake.workspace import Staged


def dedupe_batches(bronze: DataFrame) -> DataFrame:
    """Keep one row per batch and paper: the highest version, with ties going to the latest row."""
    return max_row_per_key(
        with_paper_key(bronze), ["batch_id", "paper_id"], ["version_no", "row_no"]
    )


def build_dedupe_report(bronze: DataFrame) -> DataFrame:
    """Return each row that `dedupe_batches` keeps, with its number of distinct candidate rows."""
    report_columns = [
        "batch_id",
        "paper_id",
        "row_no",
        "version_no",
        "id",
        "title",
        "published",
    ]
    return max_row_per_key(
        with_paper_key(bronze).select(*report_columns).distinct(),
        ["batch_id", "paper_id"],
        ["version_no", "row_no"],
        candidate_rows=count("*"),
    )


def compute_transitions(
    bronze: DataFrame, stored: DataFrame, fields: list[str]
) -> DataFrame:
    """Return each paper's fields and version before (`old`) and after (`new`) each batch.

    `old` is null for a new paper. Batches are deduplicated before the window is applied, so a
    paper's window partition is bounded by the number of batches, however often it is delivered.
    """
    state = struct(*fields, "version_no").alias("new")
    required_columns = dict.fromkeys(["batch_id", "row_no", "id", *fields])
    incoming_states = dedupe_batches(bronze.select(*required_columns)).select(
        "paper_id", "batch_id", state
    )
    initial_states = (
        stored.join(
            with_paper_key(bronze).select("paper_id").distinct(),
            "paper_id",
            "left_semi",
        )
        .withColumn("version_no", version_no())
        .select("paper_id", lit(None).cast("bigint"), state)
    )
    paper_window = Window.partitionBy("paper_id").orderBy(asc_nulls_first("batch_id"))
    transitions = incoming_states.union(initial_states).withColumn(
        "old", lag("new").over(paper_window)
    )
    return transitions.filter("batch_id IS NOT NULL")


def build_change_feed(bronze: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each batch's inserts and non-empty updates, with changed fields and downgrade flag."""
    old, new = col("old"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in RECORD_FIELDS
    )
    changes = compute_transitions(bronze, stored, list(RECORD_FIELDS)).select(
        "batch_id",
        "paper_id",
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        old["id"].alias("old_id"),
        new["id"].alias("new_id"),
        when(old.isNotNull(), concat_ws(",", *changed_fields)).alias("changed_fields"),
        (old.isNotNull() & (new["version_no"] < old["version_no"])).alias(
            "is_downgrade"
        ),
    )
    return changes.filter("changed_fields IS DISTINCT FROM ''")


def count_reclassifications(bronze: DataFrame, stored: DataFrame) -> DataFrame:
    """Count primary category changes of existing papers, including changes to or from null.

    A change with a lower version is most likely late-arriving data, not a real reclassification.
    """
    old = col("old.primary_category")
    new = col("new.primary_category")
    return (
        compute_transitions(bronze, stored, ["primary_category"])
        .filter(isnotnull("old") & ~old.eqNullSafe(new))
        .groupBy(old.alias("old_category"), new.alias("new_category"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("paper_id").alias("paper_count"),
            count_if(col("new.version_no") < col("old.version_no")).alias(
                "downgrade_count"
            ),
        )
    )


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each paper's most recently delivered version.

    Consecutive rows with the same version form a period. Its delivery count is the number of rows
    remaining at its start minus the number remaining at the start of the next period.
    """
    keys = ["paper_id"]
    order_by = ["landed_at", "row_no"]
    attribute_columns = ["version_no", "title", "primary_category"]
    deliveries = Staged(
        with_paper_key(bronze).select(*keys, *order_by, *attribute_columns).distinct()
    )
    with_previous = with_running_aggregates(
        deliveries.rows,
        keys,
        order_by,
        deliveries.row_count,
        previous=before("max", struct(*order_by, "version_no")),
        later_rows=after("sum", lit(1)),
    )
    period_starts = Staged(
        with_previous.filter("version_no IS DISTINCT FROM previous.version_no")
        .withColumn("remaining", coalesce("later_rows", lit(0)) + 1)
        .drop("previous", "later_rows")
    )
    deliveries.release()
    periods = with_running_aggregates(
        period_starts.rows,
        keys,
        order_by,
        period_starts.row_count,
        earlier_periods=before("sum", lit(1)),
        following=after("min", struct(*order_by, "remaining")),
    )
    return periods.select(
        "paper_id",
        (coalesce("earlier_periods", lit(0)) + 1).cast("int").alias("period_no"),
        *attribute_columns,
        col("landed_at").alias("valid_from"),
        col("following.landed_at").alias("valid_to"),
        isnull("following").alias("is_current"),
        (col("remaining") - coalesce("following.remaining", lit(0))).alias(
            "deliveries"
        ),
    )
