"""The two main gold tables and the job that rebuilds them from silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from paperlake.lake import Lake
from paperlake.silver.table import SILVER_TABLE

CATEGORY_TRENDS = "category_trends"
PAPERS_ENRICHED = "papers_enriched"
TREND_KEYS = ("year_month", "primary_category")
TRENDS_SCHEMA = (
    "year_month string, primary_category string, paper_count long, unique_papers long"
)


def category_trends(silver: DataFrame) -> DataFrame:
    """Count papers per month and primary category.

    Silver has one row per paper, so there is no need for a distinct count that shuffles ids.
    """
    grouped = silver.filter("primary_category IS NOT NULL").groupBy(*TREND_KEYS)
    return grouped.agg(
        count("*").alias("paper_count"), count("paper_id").alias("unique_papers")
    )


def sort_for_display(trends: DataFrame) -> DataFrame:
    """Sort by month, then by descending count. Stored tables are unordered, so sort on read."""
    return trends.orderBy("year_month", desc("paper_count"), "primary_category")


def papers_enriched(silver: DataFrame) -> DataFrame:
    """Return one flat row per paper, without array columns."""
    return silver.select(
        "paper_id",
        "title",
        "summary",
        "authors_str",
        "primary_category",
        "categories_str",
        "published_ts",
        "year_month",
        "ingested_at",
    )


def refresh_gold(lake: Lake, silver_name: str = SILVER_TABLE) -> dict[str, int]:
    """Overwrite both gold tables from one version of silver and return the rows written to each."""
    silver = lake.spark.table(lake.qualified(silver_name))
    trends = lake.table(CATEGORY_TRENDS)
    enriched = lake.table(PAPERS_ENRICHED)
    # The enriched table has every paper, so reuse it to run silver's merge-on-read only once.
    papers = enriched.overwrite(papers_enriched(silver))
    trends.overwrite(category_trends(papers))
    return {
        CATEGORY_TRENDS: trends.rows_written(),
        PAPERS_ENRICHED: enriched.rows_written(),
    }
