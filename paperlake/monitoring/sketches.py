"""Approximate metrics from mergeable sketches, which scan once and shuffle fixed-size summaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    when,
)

from paperlake.functions.records import byline, filter_dated_records, with_paper_key
from paperlake.functions.times import seconds_between, to_utc_date

DAILY_SKETCHES = "daily_sketches"

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# Bounds the rank error of each quantile to 0.1% of the rows.
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = (50, 90, 99)
_MAX_MERGE_TASKS = 1_000


def daily_sketches(records: DataFrame) -> DataFrame:
    """Build record counts and paper and author HyperLogLog sketches per category and fetch day."""
    authorships = (
        with_paper_key(records)
        .filter("primary_category IS NOT NULL")
        .withColumn("fetch_day", to_utc_date("fetched_at"))
        .select("*", posexplode_outer(byline()).alias("place", "author"))
    )
    is_first_row_of_record = coalesce("place", lit(0)) == 0
    paper_id = when(is_first_row_of_record, col("paper_id"))
    return authorships.groupBy("primary_category", "fetch_day").agg(
        count_if(is_first_row_of_record).alias("record_count"),
        hll_sketch_agg(paper_id, _REGISTER_BITS).alias("papers"),
        hll_sketch_agg("author", _REGISTER_BITS).alias("authors"),
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge each category's daily sketches into a single row with a null `fetch_day`."""
    return sketches.groupBy("primary_category").agg(
        lit(None).cast("date").alias("fetch_day"),
        F.sum("record_count").alias("record_count"),
        hll_union_agg("papers").alias("papers"),
        hll_union_agg("authors").alias("authors"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paper and author counts from the sketches."""
    return sketches.select(
        "primary_category",
        "fetch_day",
        "record_count",
        hll_sketch_estimate("papers").alias("approx_papers"),
        hll_sketch_estimate("authors").alias("approx_authors"),
    )


def estimate_arrival_lag(records: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of submission-to-fetch seconds by category."""
    lag = seconds_between("published_ts", "fetched_at")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    by_category = filter_dated_records(records).groupBy("primary_category")
    summaries = by_category.agg(
        count("*").alias("record_count"),
        percentile_approx(lag, probabilities, _QUANTILE_ACCURACY).alias("lags"),
        F.max(lag).alias("max_lag"),
    )
    quantiles = (col("lags")[i].alias(f"lag_p{p}") for i, p in enumerate(_PERCENTILES))
    return summaries.select("primary_category", "record_count", *quantiles, "max_lag")


def find_frequent_authors(
    records: DataFrame, min_share: float = 0.0004, max_error: float = 0.0001
) -> DataFrame:
    """Return the authors whose estimated share of all authorships is at least `min_share`.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total, and m is
    chosen so that this equals `max_error`. The result therefore includes every author above
    `min_share + max_error` and none below `min_share - max_error`. Sketches are merged in two
    stages so that no single task receives the sketches of every partition.
    """
    num_counters = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        records.select(explode(byline()).alias("author"))
        .withColumn("task_group", spark_partition_id() % _MAX_MERGE_TASKS)
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate(author, {num_counters})").alias("sketch"),
            count("*").alias("signatures"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("signatures").alias("total_signatures"),
    )
    top_authors = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged_sketch.select(
        top_authors.alias("author", "approx_signatures"), "total_signatures"
    )
    return estimates.filter(
        col("approx_signatures") >= min_share * col("total_signatures")
    )
