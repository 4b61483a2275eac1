"""Check that rerunning a job overwrites its outputs, even when the new output is empty."""

from datetime import timedelta

import pytest
from paperlake.ingest.pages import ingest_pages, get_page_quarantine
from paperlake.ingest.run import (
    DEFAULT_PHRASE,
    QualityGateError,
    RunRequest,
    ingest,
    land_batch,
)
from paperlake.plans.all_layers import run_all_layers
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import SCHEMAS
from paperlake.streaming.silver import load_published
from tests.samples import START, make_page_body, record
from tests.support import collect_sorted_column, make_df

END = START + timedelta(days=40)


def create_table_df(lake, table, rows):
    return make_df(lake.spark, rows, SCHEMAS[table])


def create_feed_records_df(lake, *titles_by_run):
    rows = [
        record(f"{index}v1", run_no=run_no, record_no=10 * run_no + index, title=title)
        for run_no, titles in enumerate(titles_by_run)
        for index, title in enumerate(titles)
    ]
    return create_table_df(lake, "feed_records", rows)


def create_feed_pages_df(lake, body):
    return create_table_df(
        lake, "feed_pages", [dict(page_no=1, run_no=0, fetched_at=START, body=body)]
    )


def create_ingest_runs_df(lake, *max_rejection_rates):
    rows = [
        dict(run_no=n, run_id=f"r:{n}", phrase="ø 50%/x=y", max_rejection_rate=rate)
        for n, rate in enumerate(max_rejection_rates)
    ]
    return create_table_df(lake, "ingest_runs", rows)


@pytest.mark.parametrize(("first_attempt", "kept"), [(land_batch, 0), (ingest, 1)])
def test_failed_rerun_clears_bronze_unless_watermark_advanced(
    lake, first_attempt, kept
):
    feed_df = create_feed_records_df(lake, ["sound", ""])
    first_attempt(
        lake, feed_df, RunRequest(DEFAULT_PHRASE, END, max_rejection_rate=0.5)
    )
    with pytest.raises(QualityGateError):
        ingest(lake, feed_df, RunRequest(DEFAULT_PHRASE, END))
    assert (lake.bronze.read().count(), lake.rejected.read().count()) == (kept, 1)
    ingest(lake, create_feed_records_df(lake), RunRequest(DEFAULT_PHRASE, END))
    assert (lake.bronze.read().count(), lake.rejected.read().count()) == (kept, 0)


def test_phrases_with_same_window_end_quarantine_pages_separately(lake):
    for phrase in ("one", "two"):
        ingest_pages(
            lake, create_feed_pages_df(lake, f"busy {phrase}"), RunRequest(phrase, END)
        )
    assert collect_sorted_column(get_page_quarantine(lake).read(), "body") == [
        "busy one",
        "busy two",
    ]
    ingest_pages(lake, create_feed_pages_df(lake, "<feed/>"), RunRequest("one", END))
    assert collect_sorted_column(get_page_quarantine(lake).read(), "body") == [
        "busy two"
    ]


@pytest.mark.parametrize("loaded_between", [False, True])
def test_later_batch_takes_precedence_across_jobs(lake, loaded_between):
    silver = SilverTable.of(lake)
    request = RunRequest(DEFAULT_PHRASE, END)
    v1_df, v2_df = (
        create_feed_pages_df(lake, make_page_body([record(paper)]))
        for paper in ("1v1", "1v2")
    )
    ingest_pages(lake, v1_df, request)
    if loaded_between:
        load_published(lake, silver)
    run_all_layers(lake, v2_df, create_ingest_runs_df(lake, 0.2))
    assert collect_sorted_column(silver.read(), "title") == ["Paper 1v2"]

    ingest_pages(lake, v1_df, request)
    load_published(lake, silver)
    assert collect_sorted_column(silver.read(), "title") == ["Paper 1v2"]
