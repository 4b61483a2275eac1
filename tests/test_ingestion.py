"""Tests of ingestion outputs, write order, idempotency and crash recovery."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from paperlake import files
from paperlake.gold.tables import CATEGORY_TRENDS
from paperlake.ingest.quality import QualityReport
from paperlake.ingest.quarantine import repair_dates, sample_invalid_records
from paperlake.ingest.run import (
    DEFAULT_PHRASE,
    QualityGateError,
    RunRequest,
    ingest,
    read_run_log,
)
from paperlake.plans.all_layers import run_all_layers
from paperlake.sinks.batch_folder import BatchFolder
from paperlake.sinks.marks import DEFAULT_WATERMARK, WatermarkStore
from paperlake.sources.capture import SCHEMAS
from tests.samples import START, make_page_body, record
from tests.support import collect_sorted_column, crash_before, make_df, collect_rows

END = datetime(2024, 2, 1)


def day(number):
    return datetime(2024, 1, number, tzinfo=UTC)


def on_day(number, **fields):
    return record(f"{number}v1", published=f"2024-1-{number}T00:00:00Z") | fields


def make_feed_df(lake, records):
    rows = [
        {"record_no": record_no, "run_no": 1} | fields
        for record_no, fields in enumerate(records)
    ]
    return make_df(lake.spark, rows, SCHEMAS["feed_records"])


def make_runs_df(lake, *run_nos):
    rows = [
        {"run_no": run_no, "run_id": f"r{run_no}", "phrase": "a b"}
        for run_no in run_nos
    ]
    return make_df(lake.spark, rows, SCHEMAS["ingest_runs"])


def run(lake, records, **options):
    return ingest(
        lake, make_feed_df(lake, records), RunRequest(DEFAULT_PHRASE, END, **options)
    )


def get_ingestion_state(lake):
    """Return the bronze record numbers, the quarantined record numbers and the watermark."""
    record_nos = [
        collect_sorted_column(sink.read(), "record_no")
        for sink in (lake.bronze, lake.rejected)
    ]
    return *record_nos, lake.marks.read(DEFAULT_PHRASE)


def test_batch_is_split_and_reported_by_first_failed_rule(lake):
    records = [
        on_day(9),
        on_day(9),
        on_day(9, title=""),
        record(published="soon"),
        on_day(10),
    ]
    result = run(lake, records, max_rejection_rate=0.6)
    assert result.report == QualityReport(5, 2, 3, 1, 1, 1)
    assert get_ingestion_state(lake) == ([0, 4], [1, 2, 3], day(10))
    assert dict(
        lake.rejected.read().select("record_no", "rejection_reason").collect()
    ) == {
        1: "duplicate_in_batch",
        2: "missing_fields:title",
        3: "invalid_published_date",
    }


@pytest.mark.parametrize(
    ("total", "rejected", "passes"),
    [(0, 0, True), (10, 1, True), (10, 2, True), (10, 3, False)],
)
def test_quality_gate_fails_only_above_threshold(total, rejected, passes):
    assert QualityReport(total, total - rejected, rejected).passes() is passes


def test_quality_gate_failure_quarantines_without_publishing_or_advancing_watermark(
    lake,
):
    with pytest.raises(QualityGateError, match="rejected 1 of 2 records"):
        run(lake, [on_day(9), on_day(10, authors=[])])
    assert get_ingestion_state(lake) == ([], [1], DEFAULT_WATERMARK)
    assert collect_sorted_column(read_run_log(lake), "status") == ["failed"]


def test_empty_run_writes_only_window_and_run_log(lake):
    out_of_scope_records = [
        record(summary="another field"),
        record(published="2024-02-01T00:01:00Z"),
    ]
    assert run(lake, out_of_scope_records).status == "no_data"
    assert {path.name for path in Path(lake.root).iterdir()} == {"marks", "runs"}
    assert lake.marks.history(DEFAULT_PHRASE).isEmpty()


def test_fully_rejected_batch_within_threshold_leaves_watermark_unchanged(lake):
    assert run(lake, [on_day(9, id=None)], max_rejection_rate=1.0).status == "no_data"
    assert get_ingestion_state(lake) == ([], [0], DEFAULT_WATERMARK)


def test_bronze_batch_is_utf8_json_with_null_fields_and_named_by_phrase_and_run(lake):
    run(lake, [on_day(9, title="Übung 文字", primary_category=None)])
    (part_file,) = Path(lake.bronze.location).glob("*/part-*")
    batch_name = "artificial_intelligence_scheduled__2024-02-01T00-00-00-00-00.json"
    assert part_file.parent.name == f"batch={batch_name}"
    assert "Übung 文字" in part_file.read_text("utf-8")
    (bronze_record,) = json.loads(part_file.read_text("utf-8"))
    assert bronze_record["primary_category"] is None
    assert not list(Path(lake.rejected.location).glob("batch=*"))


@pytest.mark.parametrize(
    "step", [(BatchFolder, "write", 2), (WatermarkStore, "store", 1)]
)
def test_retry_after_crash_has_no_data_loss_or_duplicates(lake, step):
    records = [on_day(9), on_day(10), on_day(11, title=None)]
    with crash_before(*step):
        run(lake, records, max_rejection_rate=0.5)
    assert lake.marks.read(DEFAULT_PHRASE) == DEFAULT_WATERMARK
    run(lake, records, max_rejection_rate=0.5)
    assert get_ingestion_state(lake) == ([0, 1], [2], day(10))


def test_rerunning_completed_run_preserves_batch_and_latest_watermark(lake):
    records = [on_day(number) for number in range(9, 13)]
    for run_id in ("first", "second", "first"):
        run(lake, records, max_results=2, run_id=run_id)
    assert get_ingestion_state(lake) == ([0, 1, 1, 2], [], day(11))


def test_max_results_keeps_oldest_records_so_watermark_skips_none(lake):
    run(lake, [record(published=None), *map(on_day, (12, 9, 11, 10))], max_results=2)
    assert get_ingestion_state(lake) == ([2, 4], [], day(10))


@pytest.mark.parametrize(("drain", "mark"), [(False, day(9)), (True, day(10))])
def test_watermark_stalls_when_its_minute_fills_max_results_unless_drained(
    lake, drain, mark
):
    lake.marks.store(DEFAULT_PHRASE, day(9))
    same_minute_records = [on_day(9, id=f"id {number}") for number in range(3)]
    run(
        lake,
        [*same_minute_records, on_day(10), on_day(11)],
        max_results=1,
        drain_mark_minute=drain,
    )
    assert lake.marks.read(DEFAULT_PHRASE) == mark


def test_watermarks_are_stored_per_phrase_with_update_timestamp(lake):
    assert lake.marks.read("a/b", default=datetime(2024, 1, 5)) == day(5)
    lake.marks.store("a/b", day(9))
    assert (lake.marks.read("a/b"), lake.marks.read("a_b")) == (
        day(9),
        DEFAULT_WATERMARK,
    )
    (entry,) = collect_rows(lake.marks.history("a/b"))
    assert entry["last_submitted_date"] == "2024-01-09T00:00:00Z"
    assert datetime.fromisoformat(entry["updated_at"]) <= datetime.now(UTC)


def test_unreadable_watermark_raises_instead_of_using_default(lake):
    lake.marks.store(DEFAULT_PHRASE, day(9))
    with crash_before(files, "read_text"):
        lake.marks.read(DEFAULT_PHRASE)


def test_replaying_old_run_through_all_layers_leaves_papers_unchanged(lake):
    bodies = [
        make_page_body([on_day(9), on_day(10)]),
        make_page_body([on_day(9, primary_category="new")]),
    ]
    pages = [
        {"page_no": number, "run_no": number, "fetched_at": START, "body": body}
        for number, body in enumerate([*bodies, "busy"], 1)
    ]
    pages = make_df(lake.spark, pages, SCHEMAS["feed_pages"])
    for runs_df in (make_runs_df(lake, 1, 2, 3), make_runs_df(lake, 1)):
        assert run_all_layers(lake, pages, runs_df) == {
            "category_trends": 2,
            "papers_enriched": 2,
        }
        trends_df = (
            lake.table(CATEGORY_TRENDS).read().select("primary_category", "paper_count")
        )
        assert dict(trends_df.collect()) == {"cogn.RS": 1, "new": 1}


def test_repair_writes_fixed_records_to_bronze_and_quarantines_unrepairable_ones(lake):
    dates = ["2024-01-05", "soon", "2024-01-05T00:00:00Z"]
    repair_dates(
        lake, make_feed_df(lake, [record(published=value) for value in dates]), "repair"
    )
    assert collect_sorted_column(lake.bronze.read(), "published") == [
        "2024-01-05T00:00:00Z"
    ]
    assert get_ingestion_state(lake)[:2] == ([0], [1])


def test_review_sample_is_uniform_and_independent_of_partitioning(lake):
    feed_df = make_feed_df(lake, [record(title=None)] * 1_000)
    sampled_record_nos = collect_sorted_column(
        sample_invalid_records(feed_df, size=200), "record_no"
    )
    assert (
        collect_sorted_column(
            sample_invalid_records(feed_df.repartition(5), size=200), "record_no"
        )
        == sampled_record_nos
    )
    assert 80 <= sum(record_no < 500 for record_no in sampled_record_nos) <= 120
