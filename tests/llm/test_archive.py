"""Tests that WARC records round-trip exactly through files and the content-addressed archive."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paperlake.llm import warc
from paperlake.llm.archive import Archive
from paperlake.llm.corpus import SCHEMAS
from tests.support import collect_sorted_column, make_df, collect_rows


def make_warc_record(record_type, content_type, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        *extra_headers,
        f"Content-Type:  {content_type}",
    ]
    header = "\r\n".join([*lines, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


# Synthetic third-party records. The body is invalid UTF-8 and resembles the start of a record.
BINARY_BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
HTTP_CONTENT_TYPE = "application/http;msgtype=response"
THIRD_PARTY_RECORDS = [
    make_warc_record("warcinfo", "application/warc-fields", b"software: none\r\n"),
    make_warc_record(
        "response",
        HTTP_CONTENT_TYPE,
        b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + BINARY_BODY,
        "X-Note: é",
    ),
    make_warc_record(
        "response",
        HTTP_CONTENT_TYPE,
        b"HTTP/1.1 404 No\r\n\r\n" + BINARY_BODY,
        "WARC-Payload-Digest: lie",
    ),
    make_warc_record("resource", "image/png", BINARY_BODY),
    make_warc_record("request", HTTP_CONTENT_TYPE, b"GET / HTTP/1.1\r\n\r\n"),
    make_warc_record("response", HTTP_CONTENT_TYPE, b"HTTP/1.1 200 cut off"),
    make_warc_record(
        "revisit", HTTP_CONTENT_TYPE, b"", "WARC-Refers-To: <urn:elsewhere>"
    ),
]


def make_records_df(spark, records):
    return make_df(spark, [{"record": record} for record in records], "record binary")


def make_pages_df(spark, rows):
    row_dicts = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    pages = make_df(spark, row_dicts, SCHEMAS["pages"])
    return pages.selectExpr(
        "*", "1 AS payload", "2 AS address", "3 AS record_id", "4 AS record"
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_archive_round_trips_files_and_deduplicates_payloads(spark, archive, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:2]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[1:]))
    )
    archive.add(warc.read_warc_files(spark, str(tmp_path / "plain.warc")))
    archive.add(warc.read_warc_files(spark, str(tmp_path / "*.warc*")))
    assert collect_sorted_column(archive.payloads(), "payload") == [
        BINARY_BODY,
        b"software: none\r\n",
    ]

    warc.write_warc_files(
        archive.records().orderBy("record").coalesce(1), str(tmp_path / "out")
    )
    (output_file,) = (tmp_path / "out").glob("part-*.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(
        sorted(THIRD_PARTY_RECORDS)
    )
    (revisit,) = collect_rows(
        warc.build_warc_index(archive.records()).filter("record_type = 'revisit'")
    )
    assert revisit["payload_digest"] is revisit["refers_to"] is None


def test_duplicate_payloads_become_revisits_of_last_page(spark, archive, strained):
    long_html = "<p>é</p>\r\n\r\n" * 100_000
    rows = [(n, f"https://example.org/{n}", "<p>hot</p>") for n in range(10, 50)]
    rows += [
        (1, None, None),
        (2, "u\r\nWARC-Type: forged", ""),
        (3, "u", long_html),
        (None, "u", long_html),
    ]
    archive.add(warc.build_warc_records(make_pages_df(spark, rows + rows[-3:])))
    actual = collect_rows(warc.build_warc_index(archive.records()).drop("url"))

    def expected_index_row(page_id, html):
        payload = (html or "").encode()
        last_page_id = {"<p>hot</p>": 49, long_html: 3}.get(html, 2)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == last_page_id else ("revisit", last_page_id)
        )
        return page_id, len(payload), digest, *type_and_reference

    assert Counter(tuple(row.values()) for row in actual) == Counter(
        expected_index_row(page_id, html) for page_id, _, html in rows
    )
    assert archive.payloads().count() == 2


def test_records_are_length_delimited_and_respect_min_revisit_bytes(spark, tmp_path):
    pages = make_pages_df(
        spark, [(1, "u", "é"), (2, "u", "é"), (3, "u", "éé"), (4, "u", "éé")]
    )
    warc.write_warc_files(
        warc.build_warc_records(pages, min_revisit_bytes=4), str(tmp_path / "out")
    )
    index = warc.build_warc_index(warc.read_warc_files(spark, str(tmp_path / "out")))
    assert dict(index.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


@pytest.mark.parametrize(
    "part, keeps_row, message",
    [
        ("payload", True, "damaged payload"),
        ("head", True, "damaged head"),
        ("payload", False, "missing payload"),
    ],
)
def test_detects_corrupt_or_missing_data(
    spark, archive, tmp_path, part, keeps_row, message
):
    archive.add(make_records_df(spark, THIRD_PARTY_RECORDS[3:4]))
    # Deliberately corrupt the stored bytes.
    (parquet_path,) = (tmp_path / "archive" / f"part={part}").glob("*.parquet")
    rows = pq.ParquetFile(parquet_path).read().to_pylist()
    corrupted_rows = [row | {"bytes": b"changed"} for row in rows if keeps_row]
    pq.write_table(
        pa.Table.from_pylist(corrupted_rows, pq.read_schema(parquet_path)), parquet_path
    )
    parquet_path.with_name(f".{parquet_path.name}.crc").unlink()
    with pytest.raises(Exception, match=message):
        archive.records().collect()


def test_rejects_truncated_records(spark, archive, tmp_path):
    with pytest.raises(Exception, match="not a WARC record"):
        archive.add(
            make_records_df(
                spark, [THIRD_PARTY_RECORDS[0], THIRD_PARTY_RECORDS[1][:-9]]
            )
        )
    assert archive.records().count() == 0
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[1][:-4])
    with pytest.raises(Exception, match="not a whole WARC record"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_handles_empty_input_and_null_records(spark, archive):
    archive.add(
        warc.build_warc_records(make_pages_df(spark, [])).union(
            make_records_df(spark, [None])
        )
    )
    assert warc.build_warc_index(archive.records()).count() == 0
