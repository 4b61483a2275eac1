"""Tests of column functions for blanks, timestamps, keys and phrase matching, on synthetic data."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, lit, struct, when

from paperlake.functions import records, text, times
from paperlake.ingest.quarantine import normalize_timestamp
from paperlake.ingest.window import search_text
from paperlake.operators.phrases import explode_by_phrase
from paperlake.schema import RECORD_SCHEMA
from tests import plain
from tests.samples import PAPER_URL_PREFIX, record
from tests.support import make_df, collect_rows, settings


def evaluate_column(spark, field, values, column):
    """Evaluate a column expression on one record per value, with `field` set to that value."""
    df = make_df(spark, [record(**{field: value}) for value in values], RECORD_SCHEMA)
    return [row["found"] for row in collect_rows(df.select(column.alias("found")))]


def test_has_text_rejects_only_null_empty_and_whitespace(spark):
    values = [None, "", " x ", *map(chr, range(0x3100))]
    actual = evaluate_column(spark, "title", values, text.has_text("title"))
    assert actual == [not plain.is_blank(value) for value in values]


def test_validation_reports_first_failed_rule(spark):
    cases = [
        (record(), None),
        (record(summary=None, primary_category=None, categories=None), None),
        (record(authors=[None]), None),
        (record(id="1111.1111"), None),
        (record(title=""), "missing_fields:title"),
        (record(authors=[]), "missing_fields:authors"),
        (record(published=None), "missing_fields:published"),
        (
            record(published=" ", id=None, authors=None),
            "missing_fields:id,authors,published",
        ),
        (record(title=None, published="soon"), "missing_fields:title"),
        (record(published="2024-05-01"), "invalid_published_date"),
    ]
    df = make_df(spark, [fields for fields, _ in cases], RECORD_SCHEMA)
    assert [
        row[0] for row in df.select(records.first_validation_error()).collect()
    ] == [r for _, r in cases]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Pacific/Kiritimati"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    rng = random.Random(1)
    seeds = ["2024-02-29T23:59:59Z", "0001-1- 1t0:0:0z", "9999-12-31T23:50:00Z"]
    seeds += ["1582-10-10T02:30:00Z", "2023-03-12T02:30:00Z"]

    def mutate(seed):
        position = rng.randrange(len(seed) + 1)
        char = rng.choice(["", *"0123456789 -:TZ+.\n\N{ARABIC-INDIC DIGIT ONE}"])
        return seed[:position] + char + seed[position + rng.randrange(2) :]

    values = [None, "", *seeds, *(mutate(rng.choice(seeds)) for _ in range(3_000))]
    timestamp_col = records.published_ts()
    formatted_col = array(
        times.format_feed_timestamp(timestamp_col), times.year_month(timestamp_col)
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate_column(spark, "published", values, formatted_col)
    assert actual == [
        [f"{ts.isoformat()}Z", ts.isoformat()[:7]] if ts else [None, None]
        for ts in map(plain.to_time, values)
    ]


def test_extracts_paper_id_and_version(spark):
    suffixes = [
        "7v1",
        "7",
        "7v",
        "7v10",
        "7v007",
        "7v1v2",
        "old/7v3",
        "a/abs/bv2",
        "v3",
        "",
        "7v1\n",
    ]
    ids = [
        None,
        "",
        "7v1",
        "http://x/ABS/7v1",
        *(PAPER_URL_PREFIX + suffix for suffix in suffixes),
    ]
    paper_id_col = when(records.has_paper_id(), records.paper_id()).otherwise("")
    actual = evaluate_column(
        spark, "id", ids, struct(paper_id_col, records.version_no())
    )
    assert [tuple(row.values()) for row in actual] == [
        plain.key_of({"id": i}) for i in ids
    ]


def test_overflowing_version_is_clamped_to_max_long(spark):
    assert evaluate_column(
        spark, "id", [PAPER_URL_PREFIX + "7v" + "9" * 30], records.version_no()
    ) == [2**63 - 1]


def test_normalizes_only_repairable_timestamps(spark, strained):
    cases = {
        "2024-01-05": "2024-01-05T00:00:00Z",
        "\t2024-01-05 10:00:00.999\n": "2024-01-05T10:00:00Z",
        "2024-01-05T10:00:00.1234567891Z": "2024-01-05T10:00:00Z",
        "2024-01-01T01:00:00+05:30": "2023-12-31T19:30:00Z",
        "2024-01-05T10:00:00-18:00": "2024-01-06T04:00:00Z",
        "2024-01-05T10:00:00+18:01": None,
        "2024-01-05T10:00:00+01:60": None,
        "2024-01-05T24:00:00": None,
        "2024-01-05T10:00": None,
        "2024-1-5": None,
        "2023-02-29": None,
        "0000-12-31T23:00:00-02:00": None,
        "0001-01-01T00:00:00+00:01": None,
        "9999-12-31T23:59:59-00:01": None,
    }
    assert evaluate_column(
        spark, "published", cases, normalize_timestamp("published")
    ) == list(cases.values())


def test_search_text_formats_bounds_in_utc_with_minute_precision(spark, strained):
    start = times.as_utc(datetime(2024, 5, 1, 0, 0, 59))
    end = datetime(2024, 5, 2, 7, tzinfo=timezone(timedelta(hours=7)))
    actual = evaluate_column(
        spark, "title", ["100% ai"], search_text("title", lit(start), lit(end))
    )
    assert actual == ['all:"100% ai" AND submittedDate:[202405010000 TO 202405020000]']


def test_phrase_match_is_literal_and_does_not_span_values(spark):
    null_fields = {
        "title": None,
        "summary": None,
        "authors": [None],
        "categories": None,
    }
    variants = [
        {},
        {"title": ""},
        {"title": "A", "summary": "b"},
        {"authors": ["a", "b"]},
        {"title": "xA Bx"},
        {"summary": "a\nb"},
        {"categories": [None, "A\x1fB", "a.b"]},
        {"authors": ["ΟΔΟΣ", "MØR"]},
    ]
    rows = [
        record(str(index), **null_fields | fields)
        for index, fields in enumerate(variants)
    ]
    phrases = ["", "ab", "a b", "a\x1fb", "a.b", "a%b", "οδος", "Mør"]
    matches_df = explode_by_phrase(make_df(spark, rows, RECORD_SCHEMA), phrases).select(
        "id", "phrase"
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (row["id"], phrase)
        for row in rows
        for phrase in phrases
        if plain.mentions_phrase(row, phrase)
    )
