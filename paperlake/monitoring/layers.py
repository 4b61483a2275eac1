"""Data quality checks that the lake holds every paper exactly once, in its latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    inline,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from paperlake.functions.records import (
    REASON_INVALID_DATE,
    REASON_MISSING_FIELDS,
    explode_authors,
    filter_dated_records,
    first_validation_error,
    with_paper_key,
    paper_id,
    published_ts,
    version_no,
)
from paperlake.functions.text import digest, has_text, replace_whitespace
from paperlake.functions.times import to_utc_date
from paperlake.operators.skew import with_group_aggregates
from paperlake.workspace import materialize


def reconcile_layers(
    feed: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Reconcile the layers per paper, using one aggregation over their union instead of joins."""

    def tag_with_layer(df: DataFrame, layer: str) -> DataFrame:
        return df.select("paper_id", "version_no", lit(layer).alias("layer"))

    layer = col("layer")
    version = col("version_no")
    papers = (
        tag_with_layer(with_paper_key(feed), "feed")
        .union(
            tag_with_layer(
                with_paper_key(bronze.select("row_no", "id").distinct()), "bronze"
            )
        )
        .union(tag_with_layer(silver.withColumn("version_no", version_no()), "silver"))
        .groupBy("paper_id")
        .agg(
            count_if(layer == "feed").alias("feed_rows"),
            count_if(layer == "bronze").alias("bronze_rows"),
            bool_or(layer == "silver").alias("is_stored"),
            F.max(when(layer == "feed", version)).alias("feed_version"),
            F.max(when(layer != "feed", version)).alias("lake_version"),
        )
    )
    status = (
        when(isnull("lake_version"), "not_landed")
        .when(isnull("feed_version"), "lake_only")
        .when(col("feed_version") > col("lake_version"), "stale")
        .otherwise("current")
    )
    return papers.withColumn("status", status)


def audit_silver(papers: DataFrame) -> DataFrame:
    """Count the failing silver rows per batch and expectation, with an example paper id."""
    is_primary_listed = array_contains(
        "categories", col("primary_category")
    ).eqNullSafe(True)
    failure_conditions = {
        "key_matches_id": ~paper_id().eqNullSafe(col("paper_id")),
        "required_fields_filled": first_validation_error().startswith(
            REASON_MISSING_FIELDS
        ),
        "date_valid": first_validation_error() == REASON_INVALID_DATE,
        "published_before_loaded": published_ts() > col("ingested_at"),
        "main_category_filled": ~has_text("primary_category"),
        "main_category_listed": has_text("primary_category") & ~is_primary_listed,
    }
    findings = [
        struct(
            lit(name).alias("expectation"),
            count_if(has_failed).alias("failed_rows"),
            F.min(when(has_failed, col("paper_id"))).alias("example_paper_id"),
        )
        for name, has_failed in failure_conditions.items()
    ]
    batches = papers.groupBy("batch_id").agg(
        count("*").alias("batch_rows"), array(*findings).alias("findings")
    )
    return batches.select("batch_id", "batch_rows", inline("findings"))


def find_resubmissions(papers: DataFrame) -> DataFrame:
    """Find papers that share a title (ignoring case and whitespace) and author with an earlier one.

    Each paper is compared only with the earliest paper in each of its (title, author) groups, which
    avoids a quadratic number of pairs for common titles.
    """
    title_digest = digest(replace_whitespace(lower("title"), "")).alias("title_digest")
    authorships = materialize(
        explode_authors(
            filter_dated_records(papers).filter(has_text("title")),
            "published_ts",
            title_digest,
        )
    )
    earliest = F.min(struct("published_ts", "paper_id"))
    grouped = with_group_aggregates(
        authorships,
        ["title_digest", "author"],
        ["paper_id"],
        least_size=2,
        earliest=earliest,
    )
    resubmissions = (
        grouped.filter("earliest.paper_id != paper_id")
        .groupBy("paper_id", "published_ts")
        .agg(F.min("earliest").alias("original"))
    )
    days_between = date_diff(
        to_utc_date("published_ts"), to_utc_date("original.published_ts")
    )
    return resubmissions.select(
        "paper_id",
        col("original.paper_id").alias("original_id"),
        days_between.alias("days_between"),
    )
