"""Tests for content-defined chunking and chunk deduplication against reference implementations."""

from collections import Counter
from itertools import groupby, pairwise

import xxhash

from paperlake.llm.chunking import GEAR_TABLE, chunk_documents, remove_repeated_chunks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_chunks(text, radius=20):
    data = (text or "").encode()
    rolling_hash = 0
    hashes = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    local_minima = [
        i + 1
        for i in range(15 + radius, len(data) - radius)
        if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + radius + 1])
    ]
    boundaries = {len(data)}
    for start, end in pairwise([0, *local_minima, len(data)]):
        for offset in range(start, end, 12 * radius):
            boundaries.add(len(data[:offset].decode(errors="ignore").encode()))
    return [data[start:end] for start, end in pairwise(sorted(boundaries))]


def reference_remove_duplicates(texts):
    seen = set()
    for text in texts:
        flagged_chunks = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in reference_chunks(text)
        ]
        runs = groupby(flagged_chunks, key=lambda pair: pair[0])
        merged_runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in runs
        ]
        yield b"".join(
            run
            for is_duplicate, run in merged_runs
            if not is_duplicate or len(run) < 128
        ).decode()


def test_chunks_match_reference_rolling_hash(spark):
    texts = [
        make_prose(1, 400),
        "",
        make_prose(2, 300, "cc"),
        "short",
        "€" * 500,
        "a" + "€" * 500,
        None,
    ]
    actual = collect_rows(
        chunk_documents(make_documents_df(spark, texts, partitions=1)).orderBy(
            "doc_id", "start"
        )
    )
    assert [
        (row["doc_id"], row["end"] - row["start"], row["digest"]) for row in actual
    ] == [
        (doc_id, len(chunk), xxhash.xxh3_128_hexdigest(chunk))
        for doc_id, text in enumerate(texts)
        for chunk in reference_chunks(text)
    ]


def test_insertion_changes_only_nearby_chunks(spark):
    text = make_prose(1, 2000)
    chunks = collect_rows(
        chunk_documents(
            make_documents_df(spark, [text, f"{text[:500]}new{text[500:]}"])
        )
    )
    digests_before, digests_after = (
        {row["digest"] for row in chunks if row["doc_id"] == n} for n in (0, 1)
    )
    assert len(digests_before) > 200
    assert len(digests_after - digests_before) <= 3


def test_deduplication_matches_sequential_reference(spark, strained):
    passages = [make_prose(f"shared {n}", 55, "bb") for n in range(3)]
    texts = [
        f"{make_prose(n, n)} {passages[n % 3]} {make_prose(-n, 40)}"
        for n in range(1, 61)
    ]
    texts += [texts[5], make_prose("twice", 80) * 2, make_prose("own", 500)]
    actual = collect_by_doc_id(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert [actual[n]["text"] for n in range(len(texts))] == list(
        reference_remove_duplicates(texts)
    )
    assert [n for n in range(len(texts)) if not actual[n]["n_removed"]] == [0, 1, 2, 62]


def test_handles_edge_case_rows(spark):
    text = make_prose(1, 60)
    duplicate_row_text = make_prose(2, 60)
    long_text = make_prose(3, 100_000)
    rows = [
        (0, None),
        (1, ""),
        (None, text),
        (2, text),
        (3, duplicate_row_text),
        (3, duplicate_row_text),
    ]
    rows += [(4, long_text), (5, long_text)]
    actual = collect_rows(
        remove_repeated_chunks(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [
            (0, None),
            (1, ""),
            (None, ""),
            (2, text),
            (3, duplicate_row_text),
            (3, duplicate_row_text),
            (4, long_text),
            (5, ""),
        ]
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_input_and_empty_documents(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
    assert chunk_documents(make_documents_df(spark, ["", None])).count() == 0
