"""Check the ingestion and bronze queries that SQL can't express against a pure-Python reference."""

from collections import Counter, defaultdict
from datetime import datetime

from tests import plain, samples
from tests.plain import FIELDS, select_fields
from tests.support import assert_same_rows, write_capture

END = datetime(2024, 3, 1)
RUN_ENDS = (datetime(2024, 1, 21), datetime(2024, 2, 10), END)


def get_stored_watermark(capture, phrase):
    watermarks = {
        row["phrase"]: row["last_submitted_date"]
        for row in capture.table("stored_marks")
    }
    return plain.to_time(watermarks.get(phrase)) or plain.DEFAULT_WATERMARK


def get_records_in_window(capture, phrase, start, end):
    records = sorted(capture.table("feed_records"), key=lambda r: r["record_no"])
    candidates = [
        r for r in records if plain.time_of(r) and plain.mentions_phrase(r, phrase)
    ]
    return [r for r in candidates if plain.in_window(r, start, end)]


def expected_run_log_row(batch, watermark, end):
    """Return the expected run log row for a run that ingests this batch."""
    accepted = plain.get_accepted_records(batch)
    return {
        "run_end": end,
        "mark_before": watermark,
        "total_input": len(batch),
        "rejected_count": sum(
            bool(r["reason"]) for r in plain.with_rejection_reasons(batch)
        ),
        "landed_count": len(accepted),
        "mark_after": max(map(plain.time_of, accepted), default=watermark),
    }


def get_run_batches(capture):
    """Yield each run in `ingest_runs` with its batch, limited to `max_results` if positive."""
    records = plain.parse_page_records(capture.table("feed_pages"))
    for run in capture.table("ingest_runs"):
        batch = [record for record in records if record["run_no"] == run["run_no"]]
        yield run, (
            batch[: run["max_results"]] if (run["max_results"] or 0) > 0 else batch
        )


def test_ingest_run(capture):
    phrase = "artificial intelligence"
    watermark = get_stored_watermark(capture, phrase)
    batch = [
        r
        for r in plain.parse_page_records(capture.table("feed_pages"))
        if plain.mentions_phrase(r, phrase)
        and (not plain.time_of(r) or plain.in_window(r, watermark, END))
    ]
    accepted = plain.get_accepted_records(batch)
    new_watermark = max(map(plain.time_of, accepted), default=watermark)
    expected = [
        select_fields(
            r, "page_no", "pos", "id", "title", "published", mark_after=new_watermark
        )
        | {
            "destination": (
                "quarantine" if r["reason"] else "bronze" if accepted else "withheld"
            )
        }
        for r in plain.with_rejection_reasons(batch)
    ]
    assert_same_rows(capture.result("ingest_run"), expected)


def test_ingest_run_reports_withheld_records_when_quality_gate_fails(spark, tmp_path):
    body = samples.make_page_body([samples.record()] * 2)
    pages = [{"page_no": 1, "run_no": 1, "fetched_at": samples.START, "body": body}]
    result = write_capture(spark, tmp_path, {"feed_pages": pages}).result("ingest_run")
    assert {row["pos"]: row["destination"] for row in result} == {
        1: "withheld",
        2: "quarantine",
    }
    assert {row["mark_after"] for row in result} == {plain.DEFAULT_WATERMARK}


def test_ingest_incremental_runs(capture):
    watermark, expected = plain.DEFAULT_WATERMARK, []
    for end in RUN_ENDS:
        batch = get_records_in_window(
            capture, "artificial intelligence", watermark, end
        )
        expected.append(expected_run_log_row(batch, watermark, end))
        watermark = expected[-1]["mark_after"]
    assert_same_rows(capture.result("ingest_incremental_runs"), expected)


def test_ingest_capped_runs(capture):
    watermark, expected = plain.DEFAULT_WATERMARK, []
    for end in RUN_ENDS:
        window_records = get_records_in_window(
            capture, "artificial intelligence", watermark, end
        )
        after_watermark = [
            r for r in window_records if not plain.in_window(r, watermark, watermark)
        ]
        over_limit = {
            r["record_no"] for r in sorted(after_watermark, key=plain.time_of)[100:]
        }
        log_row = expected_run_log_row(
            [r for r in window_records if r["record_no"] not in over_limit],
            watermark,
            end,
        )
        watermark = log_row["mark_after"]
        expected.append(
            log_row | {"behind_seconds": int((end - watermark).total_seconds())}
        )
    assert_same_rows(capture.result("ingest_capped_runs"), expected)


def test_ingest_restart_after_stop(capture):
    watermark = get_stored_watermark(capture, "velorian lattice")
    accepted = plain.get_accepted_records(
        get_records_in_window(capture, "velorian lattice", watermark, END), 0.5
    )
    new_watermark = max(map(plain.time_of, accepted), default=None)
    expected = [
        select_fields(r, *FIELDS, mark_at_restart=watermark, mark_after=new_watermark)
        for r in accepted
    ]
    assert_same_rows(capture.result("ingest_restart_after_stop"), expected)


def test_feed_page_parse(capture):
    expected = plain.parse_page_records(capture.table("feed_pages"))
    assert_same_rows(capture.result("feed_page_parse"), expected)


def test_feed_page_audit(capture):
    first_page_nos, expected = {}, []
    for page in sorted(capture.table("feed_pages"), key=lambda page: page["page_no"]):
        entries = plain.parse_page_entries(page["body"])
        expected.append(
            select_fields(page, "page_no", "run_no")
            | {
                "status": (
                    "unreadable" if entries is None else "ok" if entries else "empty"
                ),
                "entry_count": None if entries is None else len(entries),
                "repeats_page_no": first_page_nos.get((page["run_no"], page["body"])),
            }
        )
        if page["body"] is not None:
            first_page_nos.setdefault((page["run_no"], page["body"]), page["page_no"])
    assert_same_rows(capture.result("feed_page_audit"), expected)


def test_feed_to_gold(capture):
    accepted = []
    for run, batch in get_run_batches(capture):
        threshold = run["max_rejection_rate"]
        accepted += plain.get_accepted_records(
            batch, 0.2 if threshold is None else threshold
        )
    silver = {paper["paper_id"]: paper for paper in capture.table("stored_papers")}
    silver |= plain.latest_per_paper(
        accepted, lambda r: (r["run_no"], plain.key_of(r)[1], r["page_no"], r["pos"])
    )
    paper_counts = Counter(
        (plain.get_year_month(r), r["primary_category"]) for r in silver.values()
    )
    expected = [
        {
            "year_month": month,
            "primary_category": category,
            "paper_count": n,
            "unique_papers": n,
        }
        for (month, category), n in paper_counts.items()
        if category is not None
    ]
    result = capture.result("feed_to_gold")
    assert_same_rows(result, expected)
    sort_keys = [(row["year_month"] or "", -row["paper_count"]) for row in result]
    assert sort_keys == sorted(sort_keys)


def test_quarantine_review_sample(capture):
    records = {record["record_no"]: record for record in capture.table("feed_records")}
    reason_counts = Counter(filter(None, map(plain.fault_of, records.values())))
    sampled_rows = capture.result("quarantine_review_sample")
    assert len({row["record_no"] for row in sampled_rows}) == len(sampled_rows)
    assert sorted(
        (row["rejection_reason"], row["draw_no"]) for row in sampled_rows
    ) == sorted(
        (reason, index + 1)
        for reason, count in reason_counts.items()
        for index in range(min(count, 25))
    )
    for row in sampled_rows:
        record = records[row["record_no"]]
        reason = plain.fault_of(record)
        assert (row["rejection_reason"], row["id"]) == (reason, record["id"])
        assert row["reason_size"] == reason_counts[reason]


def test_stream_feed_validation(capture):
    pages_by_run = defaultdict(list)
    for page in capture.table("feed_pages"):
        pages_by_run[page["run_no"]].append(page)
    expected = []
    for run_no, pages in pages_by_run.items():
        validated = plain.with_rejection_reasons(plain.parse_page_records(pages))
        reason_counts = Counter(
            (record["reason"] or "").partition(":")[0] for record in validated
        )
        expected.append(
            {
                "run_no": run_no,
                "page_count": len(pages),
                "unreadable_pages": sum(
                    plain.parse_page_entries(p["body"]) is None for p in pages
                ),
                "total_input": len(validated),
                "clean_count": reason_counts[""],
                "missing_fields": reason_counts["missing_fields"],
                "invalid_date": reason_counts["invalid_published_date"],
                "duplicate_in_batch": reason_counts["duplicate_in_batch"],
            }
        )
    assert_same_rows(capture.result("stream_feed_validation"), expected)
