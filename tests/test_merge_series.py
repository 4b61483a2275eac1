"""Tests for the cost and results of merging a series of batches."""

import random

import pytest
from pyspark.sql.functions import col, expr

from paperlake.silver.columns import Precedence, from_bronze_rows
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import SCHEMAS
from tests.samples import record
from tests.support import (
    assert_same_rows,
    make_df,
    make_papers_df,
    get_physical_plan,
    collect_rows,
)


def test_batch_merges_do_not_rewrite_or_sort_larger_table(spark, lake, strained):
    silver = SilverTable.of(lake)
    initial_commit = silver.adopt(make_papers_df(spark, [{"batch_id": 0}] * 200))
    batches = {1: range(190, 230), 2: range(220, 260), 3: range(195, 225)}
    rows = [
        record(f"p{paper_no}v1", batch_id=batch_id, row_no=paper_no)
        for batch_id, paper_nos in batches.items()
        for paper_no in paper_nos
    ]
    silver.merge_batches(
        from_bronze_rows(make_df(spark, rows, SCHEMAS["bronze_records"]))
    )
    assert silver.table.head().snapshot == initial_commit.snapshot
    expected = {f"p{paper_no}": 0 for paper_no in range(200)}
    for batch_id, paper_nos in batches.items():
        expected |= {f"p{paper_no}": batch_id for paper_no in paper_nos}
        assert (
            dict(silver.as_of(batch_id).select("paper_id", "batch_id").collect())
            == expected
        )
        assert silver.as_of(batch_id).count() == len(expected)
        assert "SortMergeJoin" not in get_physical_plan(silver.as_of(batch_id))


def make_edge_case_arrivals(spark, source_expr):
    """Build batches 0 to 4 with out-of-order and duplicate rows. Batch 2 has only keyless rows."""
    rng = random.Random(3)
    # The records are synthetic.
    rows = [
        record(f"p{rng.randrange(90, 130)}v{rng.randrange(3)}", batch_id=batch)
        for batch in (0, 1, 3, 4)
        for _ in range(40)
    ]
    rows += [
        record(id=bad_id, batch_id=batch)
        for bad_id in (None, "", "/abs/v1")
        for batch in (2, 3)
    ]
    rows = [row | {"row_no": row_no} for row_no, row in enumerate(rows)]
    arrivals_df = from_bronze_rows(
        make_df(spark, rows + rows[::2], SCHEMAS["bronze_records"])
    )
    arrival = col("arrival").withField(
        "delivery_no", expr("pmod(xxhash64(arrival), 3)")
    )
    return arrivals_df.withColumn(
        "arrival", arrival.withField("source", expr(source_expr))
    )


@pytest.mark.parametrize(
    ("precedence", "source"),
    [
        (Precedence.LAST_ARRIVAL, "'bronze'"),
        (Precedence.NEWEST_VERSION, "'bronze'"),
        (Precedence.LAST_ARRIVAL, "if(batch_id = 3, 'files', 'bronze')"),
    ],
)
def test_merge_batches_matches_separate_merges(
    spark, lake, strained, precedence, source
):
    arrivals_df = make_edge_case_arrivals(spark, source)
    series, separate = (
        SilverTable.at(spark, lake.path(name), precedence) for name in "ab"
    )
    for silver in (series, separate):
        silver.adopt(make_papers_df(spark, [{"batch_id": -1}] * 110))
    for batch_filter in ("false", "batch_id = 0", "true"):
        series.merge_batches(arrivals_df.filter(batch_filter))
    for batch_id in range(5):
        separate.merge(
            arrivals_df.filter(col("batch_id") == batch_id), f"batch-{batch_id}"
        )

    for read_output in (
        lambda silver: silver.table.changes(1).drop("ingested_at"),
        lambda silver: silver.history().drop("batch_id", "committed_at"),
        lambda silver: silver.keyless.read(),
    ):
        assert_same_rows(
            collect_rows(read_output(series)), collect_rows(read_output(separate))
        )
