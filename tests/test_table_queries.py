"""Test silver and gold queries that generate timestamps or surrogate keys.

Results are compared with a pure Python reference implementation.
"""

from tests import plain
from tests.plain import FIELDS, select_fields
from tests.support import assert_same_rows


def build_silver_row(paper_id, record):
    return select_fields(record, *FIELDS, paper_id=paper_id) | plain.derive_columns(
        record
    )


def test_silver_derive_columns(capture):
    result = capture.result("silver_derive_columns")
    timestamps = {row.pop("ingested_at") for row in result}
    assert len(timestamps) <= 1 and None not in timestamps
    expected = [
        select_fields(
            row, "row_no", "batch_id", paper_id=row["id"] and plain.key_of(row)[0]
        )
        | plain.derive_columns(row)
        for row in capture.table("bronze_records")
    ]
    assert_same_rows(result, expected)


def test_silver_first_load(capture):
    result = capture.result("silver_first_load")
    assert None not in [
        row.pop(name) for row in result for name in ("ingested_at", "batch_id")
    ]
    latest_records = plain.latest_per_paper_from_files(capture.table("bronze_files"))
    assert_same_rows(
        result, [build_silver_row(*item) for item in latest_records.items()]
    )


def test_silver_stream_upsert(capture):
    stored = {paper["paper_id"]: paper for paper in capture.table("stored_papers")}
    latest_records = plain.latest_per_paper(
        capture.table("bronze_records"),
        lambda r: (r["batch_id"], plain.key_of(r)[1], r["row_no"]),
    )
    result = capture.result("silver_stream_upsert")
    for row in result:
        timestamp_unchanged = row.pop("ingested_at") == stored.get(
            row["paper_id"], {}
        ).get("ingested_at")
        assert timestamp_unchanged == (row["paper_id"] not in latest_records)
    expected = [
        build_silver_row(key, r) | select_fields(r, "batch_id")
        for key, r in (stored | latest_records).items()
    ]
    assert_same_rows(result, expected)


def test_silver_commit_history(capture):
    rows = capture.table("bronze_records")
    existing_ids = set()
    expected = []
    for commit_no, batch_id in enumerate(sorted({row["batch_id"] for row in rows})):
        keys = [plain.key_of(row)[0] for row in rows if row["batch_id"] == batch_id]
        paper_ids = set(keys) - {""}
        expected.append(
            {
                "commit_no": commit_no,
                "batch_id": batch_id,
                "operation": "merge" if commit_no else "create",
                "rows_in": len(keys),
                "rows_keyless": keys.count(""),
                "rows_inserted": len(paper_ids - existing_ids),
                "rows_updated": len(paper_ids & existing_ids),
                "table_rows": len(paper_ids | existing_ids),
            }
        )
        existing_ids |= paper_ids
    result = sorted(
        capture.result("silver_commit_history"), key=lambda row: row["commit_no"]
    )
    timestamps = [row.pop("committed_at") for row in result]
    assert timestamps == sorted(timestamps) and None not in timestamps
    assert result == expected


def test_gold_star_schema(capture):
    expected = []
    for paper in capture.table("stored_papers"):
        published_at, authors = plain.time_of(paper), plain.authors_of(paper)
        fact = select_fields(
            paper,
            "paper_id",
            "primary_category",
            published_day=published_at and published_at.date(),
        )
        authorships = [
            (name, paper["authors"].index(name) + 1, 1 / len(authors))
            for name in authors
        ]
        for authorship in authorships or [(None, None, None)]:
            expected.append(
                fact | dict(zip(("author", "author_position", "credit"), authorship))
            )
    result = capture.result("gold_star_schema")
    for value_col, key_col in (
        ("author", "author_key"),
        ("primary_category", "category_key"),
    ):
        pairs = {(row[value_col], row.pop(key_col)) for row in result}
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({surrogate_key for _, surrogate_key in pairs})
        )
        assert all(
            (name is None) == (surrogate_key is None) for name, surrogate_key in pairs
        )
    assert_same_rows(result, expected)
