"""Check physical plan properties that don't affect results but matter for performance at scale."""

import re
from datetime import datetime

import pytest

from paperlake.catalog import discover_queries
from paperlake.gold.tables import refresh_gold
from paperlake.ingest.window import scan_window
from paperlake.silver.columns import from_bronze_rows
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import Capture
from tests.support import get_physical_plan, settings


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Record the physical plan of every DataFrame staged or written during the test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().simpleString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_plan_and_get_writer))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.mark.parametrize(
    "query",
    [
        "feed_to_gold",
        "collaboration_distance",
        "research_communities",
        "author_disambiguation",
        "cross_list_suggestion",
        "related_papers",
    ],
)
def test_write_plans_avoid_cross_joins_and_row_wise_python_udfs(
    sample, written_plans, query
):
    sample.frame(query)
    assert written_plans
    for plan in written_plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


def test_merge_scans_source_once(spark, lake, sample, written_plans):
    source_df = from_bronze_rows(Capture(spark, sample.folder).read("bronze_records"))
    assert SilverTable.of(lake).merge(source_df, "load").metrics["rows_keyless"] > 0
    assert "".join(written_plans).count("bronze_records.parquet") == 1


def test_merge_batches_scans_source_and_target_once(spark, lake, sample, written_plans):
    read_table = Capture(spark, sample.folder).read
    silver = SilverTable.of(lake)
    initial_commit = silver.adopt(read_table("stored_papers"))
    silver.merge_batches(from_bronze_rows(read_table("bronze_records")))
    assert silver.table.head().commit_no > 2
    assert "".join(written_plans).count("bronze_records.parquet") == 1
    assert "".join(written_plans).count(initial_commit.snapshot) == 1


def test_gold_refresh_scans_silver_once(spark, lake, sample, written_plans):
    initial_commit = SilverTable.of(lake).adopt(
        Capture(spark, sample.folder).read("stored_papers")
    )
    assert refresh_gold(lake)["papers_enriched"] == initial_commit.table_rows
    assert "".join(written_plans).count(initial_commit.snapshot) == 1


def test_landings_are_filtered_by_semi_join_before_sorting(sample, written_plans):
    sample.frame("stream_landing_delay")
    (window_plan,) = [plan for plan in written_plans if "Window" in plan]
    assert re.search(r"Join \[id#\d+\], \[id#\d+\], LeftSemi", window_plan)


@pytest.mark.parametrize("query", ["window_scan_capped", "run_backlog_plan"])
def test_multi_phrase_window_scans_push_down_year_filter(sample, written_plans, query):
    plans = get_physical_plan(sample.frame(query)) + "".join(written_plans)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(published,202\d\)", plans)


@pytest.mark.parametrize("query", discover_queries())
def test_result_plans_avoid_cross_joins_and_row_wise_python_udfs(capture, query):
    plan = get_physical_plan(capture.outcome(query).frame)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        "required_field_check",
        "published_date_check",
        "silver_derive_columns",
        "phrase_search",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(sample, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(sample.frame(query))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        ("published_date_check", {"record_no", "published"}),
        ("reread_overlap", {"run_no", "id"}),
        ("layer_reconciliation", {"id", "row_no", "paper_id"}),
        ("top_categories_by_month", {"primary_category", "published"}),
        ("author_profiles", {"authors", "primary_category", "published"}),
    ],
)
def test_unused_columns_are_pruned(sample, query, columns):
    assert get_scanned_columns(get_physical_plan(sample.frame(query))) == columns


def test_filters_are_pushed_down(sample):
    plan = get_physical_plan(sample.frame("top_categories_by_month"))
    assert re.search(r"PushedFilters: .*IsNotNull\(primary_category\)", plan)


def test_scan_window_pushes_down_year_filter(spark, sample):
    feed_df = Capture(spark, sample.folder).read("feed_records")
    window_df = scan_window(
        feed_df, "", datetime(2023, 12, 1), datetime(2024, 1, 9), take_undated=False
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published,2023\)",
        get_physical_plan(window_df),
    )


@pytest.mark.parametrize("query", ["window_scan_capped", "top_authors_by_category"])
def test_top_n_limit_is_applied_before_shuffle(sample, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(sample.frame(query))
    )


def test_only_small_tables_are_repartitioned(spark, sample):
    def get_read_plan():
        return get_physical_plan(
            Capture(spark, sample.folder).read("feed_pages", spread=True)
        )

    assert "Exchange" in get_read_plan()
    with settings(spark, {"spark.paperlake.spreadBytes": "1000"}):
        assert "Exchange" not in get_read_plan()
