"""Gold jobs that read from a capture and write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paperlake.gold import tables
from paperlake.gold.live_trends import get_live_trends_table, update_trends
from paperlake.gold.rollup import SUBJECT_SUMMARY, subject_summary
from paperlake.gold.star import Star
from paperlake.gold.tables import CATEGORY_TRENDS, PAPERS_ENRICHED
from paperlake.lake import Lake
from paperlake.silver.columns import from_bronze_rows, with_derived_columns
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import Capture

# Each silver row was last written either by its batch's merge or by the initial table load.
ACTIVE_COMMITS_SQL = """
    WITH silver AS (
        SELECT if(arrival.source = 'stored', NULL, batch_id) AS batch_id, count(*) AS papers
        FROM papers_silver GROUP BY 1
    ), gold AS (
        SELECT 'papers_enriched' AS table_name, (SELECT count(*) FROM papers_enriched) AS size, *
        FROM papers_enriched_history
        UNION ALL
        SELECT 'category_trends', (SELECT count(*) FROM category_trends), *
        FROM category_trends_history
    )
    SELECT 'papers_silver' AS table_name, commit_no, operation,
        metrics.rows_inserted + metrics.rows_updated AS rows_written,
        coalesce(papers, 0) AS rows_in_force, committed_at
    FROM papers_silver_history LEFT JOIN silver ON metrics.batch_id <=> silver.batch_id
    UNION ALL
    SELECT table_name, commit_no, operation, rows_written,
        if(commit_no = max(commit_no) OVER (PARTITION BY table_name), size, 0), committed_at
    FROM gold
"""
LATEST_PAPERS_SQL = """
    SELECT primary_category, rank_no, paper_id, title, authors_str, published_ts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY primary_category ORDER BY published_ts DESC, paper_id
        ) AS rank_no
        FROM papers_enriched
        WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
    )
    WHERE rank_no <= :per_category
"""


def gold_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `category_trends`, the monthly paper counts per primary category.

    Returns one row per month and category, sorted by month and then by descending count. Undated
    papers are counted under a null month, and papers without a primary category are excluded.
    """
    trends = tables.category_trends(
        with_derived_columns(Capture(spark, folder).read("stored_papers"))
    )
    return tables.sort_for_display(
        Lake.scratch(spark).table(CATEGORY_TRENDS).overwrite(trends)
    )


def gold_papers_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `papers_enriched`, a flattened copy of silver for BI tools.

    Returns one row per stored paper, with authors and categories as strings, plus the publication
    timestamp and month.
    """
    enriched = tables.papers_enriched(
        with_derived_columns(Capture(spark, folder).read("stored_papers"))
    )
    return Lake.scratch(spark).table(PAPERS_ENRICHED).overwrite(enriched)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh gold before and after merging the pending bronze records into silver.

    Returns one row per refresh and gold table, with the row count from the table's commit history.
    """
    capture = Capture(spark, folder)
    lake = Lake.scratch(spark)
    silver = SilverTable.of(lake)
    silver.adopt(capture.read("stored_papers"))
    tables.refresh_gold(lake)
    silver.merge(from_bronze_rows(capture.read("bronze_records")), "waiting")
    tables.refresh_gold(lake)

    def get_refresh_history(name: str) -> DataFrame:
        refresh_no = (col("commit_no") + 1).cast("int").alias("refresh_no")
        commits = lake.table(name).history()
        return commits.select(refresh_no, lit(name).alias("table_name"), "rows_written")

    return get_refresh_history(CATEGORY_TRENDS).union(
        get_refresh_history(PAPERS_ENRICHED)
    )


def gold_trends_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update the trends incrementally from each bronze batch, without a full rebuild.

    Returns one row per batch and changed group, with the net delta and the resulting count. A
    revised paper is subtracted from its old group, and groups that reach zero are deleted.
    """
    read = Capture(spark, folder).read
    trends = get_live_trends_table(Lake.scratch(spark))
    return update_trends(trends, read("bronze_records"), read("stored_papers"))


def gold_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver as a star schema and rejoin its tables to show that no data is lost.

    Returns one row per paper and author, with the author's position and equal share of the credit.
    A paper without authors has one row. Surrogate keys are not stable across builds.
    """
    star = Star.of(Lake.scratch(spark))
    star.build(Capture(spark, folder).read("stored_papers"))
    return star.joined()


def gold_sql_latest_papers(
    spark: SparkSession, folder: str, per_category: int = 10
) -> DataFrame:
    """Query the latest papers in each primary category using Spark SQL.

    Silver and `papers_enriched` are registered by name first. Returns up to `per_category` dated
    papers per category, breaking ties by ascending paper id.
    """
    lake = Lake.scratch(spark)
    silver = SilverTable.of(lake)
    silver.adopt(Capture(spark, folder).read("stored_papers"))
    lake.table(PAPERS_ENRICHED).overwrite(tables.papers_enriched(silver.read()))
    return lake.sql(LATEST_PAPERS_SQL, per_category=per_category)


def lake_history_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query how many rows each commit wrote and how many are still current, using Spark SQL.

    Each bronze batch is merged into silver separately, and gold is refreshed before and after.
    Returns one row per table and commit, based on the tables and their `<table>_history` views.
    """
    read = Capture(spark, folder).read
    lake = Lake.scratch(spark)
    silver = SilverTable.of(lake)
    silver.adopt(read("stored_papers"))
    tables.refresh_gold(lake)
    silver.merge_batches(from_bronze_rows(read("bronze_records")))
    tables.refresh_gold(lake)
    return lake.sql(ACTIVE_COMMITS_SQL)


def subject_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish rollup counts for drilling down from all papers to subject and category.

    Returns one row per group and subtotal, per year and across all years. A null key means 'all'.
    Author counts are exact distinct counts, so they are not additive across groups.
    """
    summary = subject_summary(Capture(spark, folder).read("stored_papers"))
    return Lake.scratch(spark).table(SUBJECT_SUMMARY).overwrite(summary)
