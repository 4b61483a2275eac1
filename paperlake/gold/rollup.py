"""Rollup of paper and author counts by year, subject and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    year,
)

from paperlake.functions.records import byline, filter_dated_records, extract_subject
from paperlake.functions.times import to_utc_date

SUBJECT_SUMMARY = "subject_summary"

_GROUPING_SETS = (["subject", "primary_category"], ["subject"], [])


def subject_summary(papers: DataFrame) -> DataFrame:
    """Count papers and exact distinct authors per group and subtotal. A null key means 'all'.

    Each paper is exploded into one row per author, plus a null-author row used to count the paper.
    Rows are pre-aggregated by year, category and author before expanding to the six grouping sets.
    """
    pre_aggregated = (
        filter_dated_records(papers)
        .filter("primary_category IS NOT NULL")
        .withColumn("published_year", year(to_utc_date("published_ts")))
        .withColumn("author", explode(array_append(byline(), lit(None).cast("string"))))
        .groupBy("published_year", "primary_category", "author")
        .agg(count_if(isnull("author")).alias("papers"))
        .withColumn("subject", extract_subject("primary_category"))
    )
    keys = ["published_year", "subject", "primary_category"]
    levels = [
        period + level
        for period in (["published_year"], [])
        for level in _GROUPING_SETS
    ]
    return pre_aggregated.groupingSets(levels, *keys).agg(
        F.sum("papers").alias("paper_count"),
        count_distinct("author").alias("author_count"),
    )
