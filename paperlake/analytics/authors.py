"""Author reports, built as chained aggregations so that skewed authors are combined map-side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    median,
    struct,
    when,
    year,
)

from paperlake.functions.records import (
    explode_authors,
    byline,
    filter_dated_records,
    published_ts,
)
from paperlake.functions.text import has_text, plain_name
from paperlake.functions.times import (
    calendar_months_between,
    quarter_start,
    to_utc_date,
)
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import with_group_aggregates
from paperlake.workspace import materialize


def build_author_profiles(papers: DataFrame) -> DataFrame:
    """Return each author's paper counts, publication date range and most frequent category."""
    category = when(has_text("primary_category"), col("primary_category")).alias(
        "category"
    )
    category_stats = (
        explode_authors(papers, category, published_ts().alias("published_ts"))
        .groupBy("author", "category")
        .agg(
            count("*").alias("papers"),
            count_if(col("place") == 0).alias("led"),
            count_if(col("team_size") == 1).alias("alone"),
            F.min("published_ts").alias("first"),
            F.max("published_ts").alias("last"),
        )
    )
    sort_key = when(isnotnull("category"), struct(-col("papers"), "category"))
    return category_stats.groupBy("author").agg(
        F.sum("papers").alias("paper_count"),
        F.sum("led").alias("first_author_count"),
        F.sum("alone").alias("solo_count"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
        F.min(sort_key)["category"].alias("main_category"),
    )


def rank_top_authors(papers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` authors per category by paper count, with fractional authorship credit."""
    author_stats = (
        explode_authors(
            papers.filter("primary_category IS NOT NULL"), "primary_category"
        )
        .groupBy("primary_category", "author")
        .agg(
            count("*").alias("paper_count"), F.sum(1 / col("team_size")).alias("credit")
        )
    )
    top_authors = top_n_per_group(
        author_stats, ["primary_category"], [desc("paper_count"), "author"], n
    )
    return top_authors.select(
        "primary_category", "rank_no", "author", "paper_count", "credit"
    )


def compute_cohort_retention(papers: DataFrame) -> DataFrame:
    """Compute quarterly retention for author cohorts, grouped by quarter of first publication."""
    # collect_set is bounded by the number of quarters, regardless of an author's paper count.
    author_quarters = (
        explode_authors(
            filter_dated_records(papers), quarter_start("published_ts").alias("quarter")
        )
        .groupBy("author")
        .agg(
            collect_set("quarter").alias("quarters"),
            F.min("quarter").alias("cohort_start"),
        )
    )
    quarters_since = (calendar_months_between("cohort_start", "quarter") / 3).cast(
        "int"
    )
    return (
        author_quarters.select("cohort_start", explode("quarters").alias("quarter"))
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.max("active_authors").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention", col("active_authors") / col("cohort_size"))
    )


def compute_team_size_stats(papers: DataFrame) -> DataFrame:
    """Compute author team size statistics per category and year.

    The exact median keeps one counter per distinct size, so its aggregation buffer stays small.
    """
    team_size = col("team_size")
    return (
        filter_dated_records(papers)
        .filter("primary_category IS NOT NULL")
        .withColumn("team_size", array_size(byline()))
        .filter(team_size > 0)
        .groupBy(
            "primary_category",
            year(to_utc_date("published_ts")).alias("published_year"),
        )
        .agg(
            count("*").alias("paper_count"),
            avg(team_size).alias("mean_size"),
            median(team_size).alias("median_size"),
            F.max(team_size).alias("max_size"),
            avg((team_size == 1).cast("int")).alias("solo_share"),
        )
    )


def map_name_variants(papers: DataFrame) -> DataFrame:
    """Map spellings that share a normalized name to the variant with the most papers."""
    name_counts = materialize(
        explode_authors(papers)
        .groupBy("author")
        .agg(count("*").alias("paper_count"))
        .withColumn("plain_name", plain_name("author"))
    )
    canonical_name = F.min(struct(-col("paper_count"), "author"))["author"]
    return (
        with_group_aggregates(
            name_counts,
            ["plain_name"],
            ["author"],
            least_size=2,
            preferred_name=canonical_name,
        )
        .filter("preferred_name IS NOT NULL")
        .select("author", "plain_name", "preferred_name", "paper_count")
    )
