"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import array, col, expr

from paperlake.monitoring.sketches import find_frequent_authors
from paperlake.silver.key_filter import build_key_filter, with_maybe_stored
from tests import plain


def test_approx_unique_papers_and_authors(capture):
    groups = defaultdict(list)
    for record in capture.table("feed_records"):
        if plain.key_of(record)[0] and record["primary_category"] is not None:
            for day in (record["fetched_at"].date(), None):
                groups[record["primary_category"], day].append(record)
    result = capture.result("approx_unique_papers")
    assert len(result) == len(groups)
    for row in result:
        records = groups[row["primary_category"], row["fetch_day"]]
        paper_count = len({plain.key_of(record)[0] for record in records})
        author_count = len(
            {name for record in records for name in plain.authors_of(record)}
        )
        assert row["record_count"] == len(records)
        assert abs(row["approx_papers"] - paper_count) <= max(2, 0.05 * paper_count)
        assert abs(row["approx_authors"] - author_count) <= max(2, 0.05 * author_count)


def test_approx_arrival_lag(capture):
    groups = defaultdict(list)
    for record in filter(plain.time_of, capture.table("feed_records")):
        lag = (record["fetched_at"] - plain.time_of(record)) // timedelta(seconds=1)
        groups[record["primary_category"]].append(lag)
    result = capture.result("approx_arrival_lag")
    assert len(result) == len(groups)
    for row in result:
        lags = groups[row["primary_category"]]
        assert (row["record_count"], row["max_lag"]) == (len(lags), max(lags))
        for quantile, estimate in (
            (0.5, row["lag_p50"]),
            (0.9, row["lag_p90"]),
            (0.99, row["lag_p99"]),
        ):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) <= (quantile + 0.005) * len(lags)
            assert sum(lag <= estimate for lag in lags) >= (quantile - 0.005) * len(
                lags
            )


def test_approx_frequent_authors(capture):
    counts = Counter(
        name for r in capture.table("feed_records") for name in plain.authors_of(r)
    )
    total = counts.total()
    result = capture.result("approx_frequent_authors")
    reported_authors = {row["author"] for row in result}
    assert reported_authors >= {
        name for name, count in counts.items() if count >= 0.0005 * total
    }
    for row in result:
        assert row["total_signatures"] == total
        assert counts[row["author"]] >= 0.0003 * total
        assert abs(row["approx_signatures"] - counts[row["author"]]) <= 0.0002 * total


def test_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    counts = {"flood": 300_000, "just in": 500, "just out": 299}
    author_col = expr(
        "CASE WHEN id % 10 < 3 THEN 'flood' WHEN id % 2000 = 5 THEN 'just in' "
        "WHEN id % 2000 = 6 AND id < 598000 THEN 'just out' ELSE string(id) END"
    )
    records_df = spark.range(total, numPartitions=5).select(
        array(author_col).alias("authors")
    )
    estimates = {
        row.author: row.approx_signatures
        for row in find_frequent_authors(records_df).collect()
    }
    assert estimates.keys() == {"flood", "just in"}
    assert all(
        abs(estimates[author] - counts[author]) <= 0.0001 * total
        for author in estimates
    )


def test_approx_known_paper_filter(capture):
    stored_ids = {paper["paper_id"] for paper in capture.table("stored_papers")}
    paper_id_by_row = {
        row["row_no"]: plain.key_of(row)[0] for row in capture.table("bronze_records")
    }
    result = capture.result("approx_known_paper_filter")
    counts = {row["paper_id"]: row["bronze_rows"] for row in result}
    assert counts == Counter(filter(None, paper_id_by_row.values()))
    assert all(row["maybe_stored"] for row in result if row["paper_id"] in stored_ids)
    false_positive_flags = [
        row["maybe_stored"] for row in result if row["paper_id"] not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_key_filter_is_compact_with_low_false_positive_rate(spark, lake):
    keys_df = spark.range(200_000).withColumn("paper_id", col("id").cast("string"))
    is_stored = col("id") < 100_000
    table = lake.table("keys")
    build_key_filter(table, keys_df.filter(is_stored))
    positives_df = with_maybe_stored(table, keys_df).filter("maybe_stored")
    assert positives_df.filter(is_stored).count() == 100_000
    assert positives_df.filter(~is_stored).count() < 300
    assert (
        sum(file.stat().st_size for file in Path(table.location).rglob("*.parquet"))
        < 250_000
    )
