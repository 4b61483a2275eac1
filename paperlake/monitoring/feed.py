"""Feed monitoring across runs: field profiles, run overlap, late records and peak minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnull,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from paperlake.functions.records import (
    filter_dated_records,
    is_field_populated,
    with_paper_key,
)
from paperlake.functions.text import digest, has_text
from paperlake.functions.times import minute_start, seconds_between
from paperlake.ingest.batches import Runs
from paperlake.ingest.window import DEFAULT_MAX_RESULTS
from paperlake.operators.phrases import explode_by_phrase
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import HotKeys
from paperlake.schema import LIST_FIELDS, RECORD_FIELDS


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per run and record field.

    Values are compared by SHA-256 digest to avoid shuffling full abstracts.
    """

    def describe_field(name: str) -> Column:
        is_list = name in LIST_FIELDS
        return struct(
            lit(name).alias("field_name"),
            digest(to_json(name) if is_list else name).alias("digest"),
            (~is_field_populated(name)).alias("is_blank"),
            (array_size(name) if is_list else length(name)).alias("length"),
        )

    value_counts = (
        records.select("run_no", inline(array(*map(describe_field, RECORD_FIELDS))))
        .groupBy("run_no", "field_name", "digest", "is_blank", "length")
        .agg(count("*").alias("records"))
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    return value_counts.groupBy("run_no", "field_name").agg(
        F.sum("records").alias("row_count"),
        count_records_where(isnull("digest")).alias("null_count"),
        count_records_where(col("is_blank")).alias("blank_count"),
        count("digest").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def compute_run_overlap(records: DataFrame) -> DataFrame:
    """Split each run's ids into new papers, new versions of known papers, and previously read ids.

    An id counts towards `fresh_ids` only in the run where it is first seen, and towards `new_ids`
    only if that is also its paper's first run. Both come from aggregations, so no join is needed.
    """
    ids_by_run = with_paper_key(records).select("run_no", "paper_id", "id").distinct()
    first_seen_counts = (
        ids_by_run.groupBy("paper_id", "id")
        .agg(F.min("run_no").alias("run_no"))
        .groupBy("paper_id", "run_no")
        .agg(count("*").alias("fresh_ids"))
    )
    new_id_counts = first_seen_counts.groupBy("paper_id").agg(
        F.min("run_no").alias("run_no"), min_by("fresh_ids", "run_no").alias("new_ids")
    )
    count_cols = ("distinct_ids", "fresh_ids", "new_ids")
    totals = (
        ids_by_run.withColumn("distinct_ids", lit(1))
        .unionByName(first_seen_counts, allowMissingColumns=True)
        .unionByName(new_id_counts, allowMissingColumns=True)
        .groupBy("run_no")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
    )
    reread_count = col("distinct_ids") - col("fresh_ids")
    return totals.select(
        "run_no",
        "distinct_ids",
        "new_ids",
        (col("fresh_ids") - col("new_ids")).alias("revised_ids"),
        reread_count.alias("reread_ids"),
        (reread_count / col("distinct_ids")).alias("reread_share"),
    )


def find_late_records(records: DataFrame, runs: Runs) -> DataFrame:
    """Return records older than the watermark reached by earlier runs of the same search phrase."""
    run_records = runs.listed(
        filter_dated_records(records).select(
            "record_no", "run_no", "id", "published_ts"
        )
    )
    prior_runs_window = (
        Window.partitionBy("phrase")
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_watermarks = (
        run_records.groupBy("run_no")
        .agg(F.max("published_ts").alias("latest"))
        .join(runs.rows, "run_no")
        .select("run_no", F.max("latest").over(prior_runs_window).alias("prior_mark"))
    )
    is_late = col("published_ts") < minute_start("prior_mark")
    late_records = runs.attach(run_records, prior_watermarks).filter(is_late)
    first_runs = run_records.groupBy("id").agg(F.min("run_no").alias("first_run_no"))
    return (
        HotKeys.find(records, ["id"])
        .join(late_records, first_runs, ["record_no"], "left")
        .select(
            "record_no",
            "run_no",
            "id",
            "published_ts",
            "prior_mark",
            seconds_between("published_ts", "prior_mark").alias("behind_seconds"),
            coalesce(col("first_run_no") < col("run_no"), lit(False)).alias(
                "seen_before"
            ),
        )
    )


def find_busiest_minutes(
    records: DataFrame,
    phrases: list[str],
    top_n: int = 10,
    max_results: int = DEFAULT_MAX_RESULTS,
) -> DataFrame:
    """Return the `top_n` minutes with the most submissions for each search phrase.

    `stalls` flags minutes that reach `max_results`, which a capped run cannot advance past.
    """
    minute_counts = (
        explode_by_phrase(filter_dated_records(records).filter(has_text("id")), phrases)
        .groupBy("phrase", minute_start("published_ts").alias("minute_start"))
        .agg(count_distinct("id").alias("id_count"))
    )
    return top_n_per_group(
        minute_counts, ["phrase"], [desc("id_count"), "minute_start"], top_n
    ).select(
        "phrase",
        "rank_no",
        "minute_start",
        "id_count",
        (col("id_count") >= max_results).alias("stalls"),
    )
