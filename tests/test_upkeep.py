"""Test reruns, archiving, silver schema evolution and table history.

Results are compared with a pure Python reference implementation.
"""

import json
from operator import itemgetter
from tests import plain
from tests.plain import FIELDS, select_fields
from tests.samples import record
from tests.support import assert_same_rows

ADDED_COLUMNS = ("comment", "page_count", "withdrawn", "pdf_link")


def get_silver_snapshots(capture):
    """Return the expected snapshot after each commit, tagging rows with the commit that wrote them."""
    snapshots = [
        {
            paper["paper_id"]: paper | {"by": 0}
            for paper in capture.table("stored_papers")
        }
    ]
    rows = sorted(
        capture.table("bronze_records"), key=lambda r: (plain.key_of(r), r["row_no"])
    )
    for batch_id in sorted({row["batch_id"] for row in rows}):
        batch = {plain.key_of(r)[0]: r for r in rows if r["batch_id"] == batch_id}
        upserts = {
            paper_id: row | {"by": len(snapshots)}
            for paper_id, row in batch.items()
            if paper_id
        }
        snapshots.append(snapshots[-1] | upserts)
    return snapshots


def get_added_column_values(json_obj):
    def null_if_wrong_type(value, expected_type):
        is_valid = type(value) is expected_type and (
            expected_type is not int or -(2**63) <= value < 2**63
        )
        return value if is_valid else None

    pdf_link = (null_if_wrong_type(json_obj.get("links"), dict) or {}).get("pdf")
    values = [*map(json_obj.get, ADDED_COLUMNS[:3]), pdf_link]
    return dict(
        zip(ADDED_COLUMNS, map(null_if_wrong_type, values, (str, int, bool, str)))
    )


def test_silver_as_of_each_commit(capture):
    expected = [
        select_fields(row, *FIELDS, "batch_id", commit_no=commit_no, paper_id=paper_id)
        for commit_no, snapshot in enumerate(get_silver_snapshots(capture))
        for paper_id, row in snapshot.items()
    ]
    assert_same_rows(capture.result("silver_as_of_commit"), expected)


def test_lake_history_sql(capture):
    def count_trend_rows(snapshot):
        categorized_rows = [
            row for row in snapshot.values() if row["primary_category"] is not None
        ]
        return len(
            {
                (plain.get_year_month(row), row["primary_category"])
                for row in categorized_rows
            }
        )

    snapshots = get_silver_snapshots(capture)
    expected = []
    for table, count_rows in (
        ("category_trends", count_trend_rows),
        ("papers_enriched", len),
    ):
        initial_count = count_rows(snapshots[0])
        final_count = count_rows(snapshots[-1])
        expected += [
            (table, 0, "overwrite", initial_count, 0),
            (table, 1, "overwrite", final_count, final_count),
        ]
    for commit_no, snapshot in enumerate(snapshots):
        counts = (
            sum(row["by"] == commit_no for row in s.values())
            for s in (snapshot, snapshots[-1])
        )
        expected.append(
            ("papers_silver", commit_no, "merge" if commit_no else "create", *counts)
        )
    actual = sorted(tuple(row.values()) for row in capture.result("lake_history_sql"))
    assert [row[:-1] for row in actual] == expected
    assert actual == sorted(actual, key=itemgetter(0, -1))


def test_silver_schema_evolution(capture):
    stored = capture.table("stored_papers")
    papers = {
        paper["paper_id"]: select_fields(paper, *FIELDS) | get_added_column_values({})
        for paper in stored
    }
    for file in sorted(
        capture.table("bronze_files"), key=itemgetter("landed_at", "file_no")
    ):
        json_objects = plain.parse_file_objects(file["body"]) or []
        rows = [
            plain.json_object_to_record(json_obj) | get_added_column_values(json_obj)
            for json_obj in json_objects
        ]
        papers |= {plain.key_of(row)[0]: row for row in sorted(rows, key=plain.key_of)}
    expected = [
        row | {"paper_id": paper_id} for paper_id, row in papers.items() if paper_id
    ]
    assert_same_rows(capture.result("silver_schema_evolution"), expected)
