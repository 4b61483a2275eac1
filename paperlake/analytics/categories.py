"""Paper volume over time and overlap between categories.

Papers are pre-aggregated by day or month. All window functions run on those aggregates, whose row
count is bounded by the date range rather than the table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    coalesce,
    col,
    date_add,
    date_diff,
    desc,
    explode,
    explode_outer,
    lag,
    lead,
    lit,
    rank,
    sequence,
    sort_array,
    try_divide,
    when,
)

from paperlake.functions.records import filter_dated_records, listed_categories
from paperlake.functions.times import (
    month_start,
    format_year_month,
    calendar_months_between,
    to_utc_date,
)
from paperlake.operators.pairs import aggregate_pairs
from paperlake.operators.skew import lookup
from paperlake.workspace import Staged, materialize


def count_monthly_papers(papers: DataFrame) -> DataFrame:
    """Count dated papers by non-null primary category and `month` (the first day of the month)."""
    return (
        filter_dated_records(papers)
        .filter("primary_category IS NOT NULL")
        .groupBy("primary_category", month_start("published_ts").alias("month"))
        .agg(F.count("*").alias("paper_count"))
    )


def compute_monthly_growth(papers: DataFrame) -> DataFrame:
    """Return gap-filled monthly category counts with share, MoM/YoY growth and a running total."""
    monthly_counts = count_monthly_papers(papers)
    category_window = Window.partitionBy("primary_category").orderBy("month")
    last_month = monthly_counts.agg(F.max("month")).scalar()
    fill_until = coalesce(
        add_months(lead("month").over(category_window), -1), last_month
    )
    filled_counts = (
        monthly_counts.withColumn("until", fill_until)
        .withColumn(
            "step", explode(sequence(lit(0), calendar_months_between("month", "until")))
        )
        .select(
            "primary_category",
            add_months("month", "step").alias("month"),
            when(col("step") == 0, col("paper_count"))
            .otherwise(0)
            .alias("paper_count"),
        )
    )

    def growth_rate(months: int) -> Column:
        return (
            try_divide("paper_count", lag("paper_count", months).over(category_window))
            - 1
        )

    month_total = F.sum("paper_count").over(Window.partitionBy("month"))
    return filled_counts.select(
        "primary_category",
        format_year_month(col("month")).alias("year_month"),
        "paper_count",
        try_divide("paper_count", month_total).alias("month_share"),
        growth_rate(1).alias("monthly_growth"),
        growth_rate(12).alias("yearly_growth"),
        F.sum("paper_count").over(category_window).alias("running_total"),
    )


def rank_monthly_categories(papers: DataFrame, n: int = 5) -> DataFrame:
    """Return each month's top `n` categories, including ties, with their previous month's rank."""
    rank_window = Window.partitionBy("month").orderBy(desc("paper_count"))
    category_window = Window.partitionBy("primary_category").orderBy("month")
    is_consecutive = lag("month").over(category_window) == add_months("month", -1)
    return (
        count_monthly_papers(papers)
        .withColumn("rank_no", rank().over(rank_window))
        .select(
            format_year_month(col("month")).alias("year_month"),
            "primary_category",
            "paper_count",
            "rank_no",
            when(is_consecutive, lag("rank_no").over(category_window)).alias(
                "previous_rank"
            ),
        )
        .filter(col("rank_no") <= n)
    )


def compute_category_overlap(papers: DataFrame) -> DataFrame:
    """Return co-occurring category pairs with their paper count, Jaccard index and lift."""
    categories = sort_array(listed_categories()).alias("listed")
    category_sets = papers.groupBy(categories).agg(F.count("*").alias("paper_count"))
    categorized_count = category_sets.agg(
        F.sum(when(array_size("listed") > 0, col("paper_count")))
    ).scalar()
    category_sizes = Staged(
        category_sets.select(explode_outer("listed").alias("category"), "paper_count")
        .groupBy("category")
        .agg(F.sum("paper_count").cast("double").alias("size"))
    )
    pairs = materialize(aggregate_pairs(category_sets, "listed", paper_count=F.sum))
    for join_key, other_key, size_col in (
        ("first", "second", "size_a"),
        ("second", "first", "size_b"),
    ):
        size_lookup = category_sizes.rows.toDF(join_key, size_col)
        pairs = lookup(
            pairs,
            size_lookup,
            [join_key],
            [other_key],
            table_rows=category_sizes.row_count,
        )
    overlap = col("paper_count").cast("double")
    size_a = col("size_a")
    size_b = col("size_b")
    return pairs.select(
        col("first").alias("category_a"),
        col("second").alias("category_b"),
        "paper_count",
        (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        (overlap * categorized_count / (size_a * size_b)).alias("lift"),
    )


def detect_daily_spikes(
    papers: DataFrame, lookback_days: int = 28, factor: int = 2
) -> DataFrame:
    """Flag days whose paper count exceeds `factor` times the trailing `lookback_days` average."""
    daily_counts = (
        filter_dated_records(papers)
        .groupBy(to_utc_date("published_ts").alias("day"))
        .agg(F.count("*").alias("papers"))
    )
    # Explode each day's count onto the following days to avoid an unpartitioned window.
    day_offset = col("ahead")
    count = col("papers")
    rolling_totals = (
        daily_counts.withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("day", day_offset).alias("published_day"))
        .agg(
            F.sum(when(day_offset == 0, count)).alias("paper_count"),
            F.sum(when(day_offset > 0, count).otherwise(0)).alias("preceding"),
        )
        .filter("paper_count IS NOT NULL")
    )
    has_history = (
        date_diff("published_day", daily_counts.agg(F.min("day")).scalar())
        >= lookback_days
    )
    exceeds_threshold = col("paper_count") * lookback_days > factor * col("preceding")
    return rolling_totals.withColumn("has_history", has_history).select(
        "published_day",
        "paper_count",
        when(col("has_history"), col("preceding") / lookback_days).alias("baseline"),
        (col("has_history") & exceeds_threshold).alias("is_spike"),
    )
