"""Tests of the tables written by the gold-layer jobs."""

from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException

from paperlake import Lake
from paperlake.gold.live_trends import get_live_trends_table, update_trends
from paperlake.gold.star import Star
from paperlake.gold.tables import CATEGORY_TRENDS, refresh_gold
from paperlake.silver.columns import from_bronze_rows
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import SCHEMAS
from tests.samples import record
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_df,
    make_papers_df,
    collect_rows,
)


def test_incremental_trends_match_full_refresh(spark, lake):
    stored_df = make_papers_df(
        spark, [{"primary_category": "left"}, {}, {"published": None}]
    )
    rows = [
        record("p0v2", batch_id=1, row_no=1),
        record("p1v2", batch_id=2, row_no=2, published="soon"),
        record("p2v2", batch_id=2, row_no=3, primary_category=None),
    ]
    bronze_df = make_df(spark, rows, SCHEMAS["bronze_records"])
    update_trends(
        get_live_trends_table(lake), bronze_df.filter("batch_id = 1"), stored_df
    )
    update_trends(get_live_trends_table(lake), bronze_df, stored_df)

    silver = SilverTable.of(lake)
    silver.adopt(stored_df)
    silver.merge(from_bronze_rows(bronze_df), "waiting")
    assert refresh_gold(lake) == {"category_trends": 2, "papers_enriched": 3}
    assert_same_rows(
        collect_rows(get_live_trends_table(lake).read()),
        collect_rows(lake.table(CATEGORY_TRENDS).read()),
    )


def test_star_schema_dimensions_are_deduplicated(spark, lake):
    star = Star.of(lake)
    star.build(make_papers_df(spark, [{}, {}, {"authors": [" "], "published": None}]))
    assert collect_sorted_column(star.authors.read(), "author") == ["Ana Berg"]
    assert collect_sorted_column(star.categories.read(), "primary_category") == [
        "cogn.RS"
    ]
    assert collect_sorted_column(star.dates.read(), "weekday") == ["Wed"]
    assert (star.fact.rows_written(), star.bridge.rows_written()) == (3, 2)


def test_failed_overwrite_preserves_existing_table(spark, lake):
    table = lake.table("numbers")
    table.overwrite(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="planned crash"):
        table.overwrite(spark.range(3).filter("isnull(raise_error('planned crash'))"))
    reopened_table = Lake.open(spark, lake.root, f"{lake.database}_again").table(
        "numbers"
    )
    assert (
        table.read().count()
        == reopened_table.read().count()
        == reopened_table.rows_written()
        == 3
    )


def test_overwrite_replaces_rows_and_schema(spark, lake):
    table = lake.table("numbers")
    for row_count, column in [(1, "a"), (2, "a"), (0, "a"), (4, "b")]:
        assert collect_sorted_column(
            table.overwrite(spark.range(row_count).toDF(column)), column
        ) == [*range(row_count)]
    assert collect_sorted_column(table.history(), "rows_written") == [0, 1, 2, 4]


def test_catalog_location_is_stable_and_holds_latest_rows(spark, lake):
    table, locations = lake.table("numbers"), set()
    for row_count in (1, 2, 0, 3):
        table.overwrite(spark.range(row_count))
        location_df = spark.sql(f"DESCRIBE EXTENDED {table.name}").filter(
            "col_name = 'Location'"
        )
        locations.add(unquote(location_df.first().data_type))
        assert [spark.read.parquet(location).count() for location in locations] == [
            row_count
        ]
