"""Check streaming results across incremental runs, restarts, and crashes between writes."""

import os
from datetime import timedelta

import pytest
from paperlake.ingest.pages import get_page_quarantine
from paperlake.session import CLUSTER_SETTINGS
from paperlake.silver.columns import Precedence
from paperlake.sinks.journal import Journal
from paperlake.sources.capture import SCHEMAS, Capture
from paperlake.streaming.alerts import raise_alerts
from paperlake.streaming.landing import track_landings
from paperlake.streaming.registers import track_sightings, monitor_error_rate
from paperlake.streaming.silver import load_rows
from paperlake.streaming.trends import track_trends
from paperlake.streaming.validation import validate_pages
from tests.samples import PAPER_URL_PREFIX, START, make_page_body, record
from tests.support import (
    add_parquet_file,
    collect_sorted_column,
    crash_after,
    make_papers_df,
    settings,
)


class IncrementalCapture(Capture):
    """A capture that appends one Parquet file to a table on each `deliver` call."""

    def deliver(self, table, *rows):
        defaults = {"run_no": 1, "batch_id": 1, "fetched_at": START, "landed_at": START}
        add_parquet_file(
            self.location(table), [defaults | row for row in rows], SCHEMAS[table]
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return IncrementalCapture(spark, str(tmp_path / "inbox"))


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def write_landing_file(folder, name, body, offset_hours):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(body, "utf-8")
    os.utime(folder / name, (hours_after_start(offset_hours).timestamp(),) * 2)


@pytest.mark.parametrize(
    ("precedence", "kept"),
    [(Precedence.LAST_ARRIVAL, "1v1"), (Precedence.NEWEST_VERSION, "1v10")],
)
def test_out_of_order_batches_respect_precedence(spark, lake, inbox, precedence, kept):
    paths = (
        inbox.location("bronze_records"),
        lake.path("silver"),
        lake.progress("silver"),
    )
    for batch_id, paper in ((2, "1v9"), (3, "1v1"), (1, "1v10")):
        inbox.deliver(
            "bronze_records", record(paper, batch_id=batch_id, row_no=batch_id)
        )
        silver = load_rows(spark, *paths, precedence)
    assert collect_sorted_column(silver.read(), "id") == [PAPER_URL_PREFIX + kept]


@pytest.mark.parametrize("commits_done", [1, 2])
def test_validation_writes_records_exactly_once_after_crash(lake, inbox, commits_done):
    def run_stream():
        return validate_pages(lake, inbox.stream("feed_pages"))

    inbox.deliver("feed_pages", {"page_no": 5, "body": make_page_body([record("1v1")])})
    run_stream()
    page_with_duplicate = {
        "page_no": 1,
        "body": make_page_body([record("1v1"), record("2v1")]),
    }
    inbox.deliver("feed_pages", page_with_duplicate, {"page_no": 2, "body": "busy"})
    with crash_after(Journal, "put", commits_done):
        run_stream()
    (counts,) = run_stream().collect()

    assert (counts.page_count, counts.clean_count, counts.duplicate_in_batch) == (
        3,
        2,
        1,
    )
    assert collect_sorted_column(lake.bronze.read(), "id") == [
        PAPER_URL_PREFIX + "1v1",
        PAPER_URL_PREFIX + "2v1",
    ]
    assert collect_sorted_column(lake.rejected.read(), "rejection_reason") == [
        "duplicate_in_batch"
    ]
    assert collect_sorted_column(get_page_quarantine(lake).read(), "body") == ["busy"]


@pytest.mark.parametrize("commits_done", [1, 2])
def test_trends_apply_category_change_exactly_once_after_crash(
    lake, inbox, commits_done
):
    def run_stream():
        return track_trends(lake, inbox.stream("bronze_records"))

    inbox.deliver("bronze_records", record("1v1", row_no=1, primary_category="old"))
    run_stream()
    inbox.deliver("bronze_records", record("1v2", row_no=2), record("2v1", row_no=3))
    with crash_after(Journal, "put", commits_done):
        run_stream()
    assert dict(run_stream().select("primary_category", "paper_count").collect()) == {
        "cogn.RS": 2
    }


def test_sightings_recover_from_crash_with_cluster_state_store(spark, lake, inbox):
    def run_stream():
        with settings(spark, CLUSTER_SETTINGS):
            return track_sightings(lake, inbox.stream("feed_records"))

    inbox.deliver("feed_records", record("1v10", record_no=1))
    run_stream()
    inbox.deliver(
        "feed_records",
        record("1v9", record_no=2, run_no=7, fetched_at=hours_after_start(-9_000)),
    )
    with crash_after(Journal, "put"):
        run_stream()
    (paper,) = run_stream().collect()
    assert (paper.deliveries, paper.top_version, paper.first_run_no) == (2, 10, 7)


def test_error_rate_windows_count_late_record_exactly_once(lake, inbox):
    def run_stream():
        return monitor_error_rate(lake, inbox.stream("feed_records"))

    inbox.deliver("feed_records", record(), record(fetched_at=hours_after_start(9_000)))
    assert collect_sorted_column(run_stream(), "alert") == [False] * 8
    inbox.deliver("feed_records", record(title=None))
    with crash_after(Journal, "put"):
        run_stream()
    assert collect_sorted_column(run_stream(), "fault_rate") == [0.0] * 4 + [0.5] * 4


def test_unmatched_record_is_updated_when_late_landing_arrives(lake, inbox):
    def collect_delays():
        delays_df = track_landings(
            lake, inbox.stream("feed_records"), inbox.stream("bronze_records")
        )
        return dict(delays_df.select("record_no", "delay_seconds").collect())

    inbox.deliver(
        "feed_records", record("1v1", record_no=1), record("2v1", record_no=2)
    )
    inbox.deliver("bronze_records", record("1v1", landed_at=hours_after_start(-1)))
    assert collect_delays() == {1: None, 2: None}
    late_records = record("1v1", landed_at=hours_after_start(24)), record(
        "2v1", landed_at=hours_after_start(24.001)
    )
    inbox.deliver("bronze_records", *late_records)
    with crash_after(Journal, "put"):
        collect_delays()
    assert collect_delays() == {1: 86_400, 2: None}


def test_alerts_are_deduplicated_per_paper(spark, lake, inbox):
    def run_stream():
        bronze_stream = inbox.stream("bronze_records")
        stored_df = make_papers_df(spark, [{}])
        return raise_alerts(lake, bronze_stream, stored_df, ["Intelligence"])

    inbox.deliver("bronze_records", record("p0v2", row_no=1), record("1v1", row_no=2))
    with crash_after(Journal, "put"):
        run_stream()
    inbox.deliver("bronze_records", record("1v2", row_no=3))
    assert collect_sorted_column(run_stream(), "row_no") == [2]
    assert (
        lake.keyed_table("phrase_alerts", ["phrase", "paper_id"]).changes().count() == 1
    )
