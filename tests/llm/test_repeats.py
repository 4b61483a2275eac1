"""Tests for suffix-array deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paperlake.llm import arrays, repeats
from paperlake.llm.repeats import find_maximal_repeats, remove_repeats
from paperlake.llm.suffix_array import LEFT_DIVERSE, iter_maximal_repeats
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_maximal_repeats(texts, min_length):
    """Map each repeated substring that cannot be extended left or right to its occurrences."""
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start))

    def is_diverse(positions, offset):
        neighbors = [(n, start + offset) for n, start in positions]
        return (
            len(
                {
                    texts[n][i] if 0 <= i < len(texts[n]) else (n, i)
                    for n, i in neighbors
                }
            )
            > 1
        )

    return {
        substring: sorted(positions)
        for substring, positions in occurrences.items()
        if is_diverse(positions, -1) and is_diverse(positions, len(substring))
    }


def reference_remove_repeats(texts, size):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + size] for text in encoded for i in range(len(text) - size + 1)
    )
    for text in encoded:
        removed = [False] * len(text)
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                removed[start : start + size] = [True] * size
        yield {
            "n_bytes": len(text),
            "n_removed": sum(removed),
            "n_spans": sum(flag for flag, _ in groupby(removed)),
            "kept_bytes": bytes(byte for byte, flag in zip(text, removed) if not flag),
        }


def assert_removal_matches_reference(spark, texts, size, **kwargs):
    actual = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts), size, **kwargs)
    )
    assert len(actual) == len(texts)
    for doc_id, expected in enumerate(reference_remove_repeats(texts, size)):
        assert {name: actual[doc_id][name] for name in expected} == expected, doc_id


def make_overlapping_texts(seed, count, length):
    """Build texts from slices of a few source strings to produce nested and overlapping repeats."""
    rng = random.Random(seed)
    sources = ["".join(rng.choices("abcé", k=length)) for _ in range(3)]
    sources += ["a" * length, "ab" * length, "abcab" * length]

    def sample_substring():
        source = rng.choice([*sources, "".join(rng.choices("abcd", k=length))])
        return source[rng.randrange(length // 2) :][: rng.randrange(length)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(4)))
        for _ in range(count)
    ]


@given(
    st.lists(st.text("ab", max_size=12).map(str.encode), max_size=4), st.integers(1, 4)
)
def test_iter_maximal_repeats_finds_all_occurrences(texts, min_length):
    positions = [
        (n, start) for n, text in enumerate(texts) for start in range(len(text))
    ]
    suffixes = [texts[n][start:] for n, start in positions]
    preceding_bytes = [
        texts[n][start - 1] if start else LEFT_DIVERSE for n, start in positions
    ]
    actual = [
        (
            suffixes[repeat.suffixes[0]][: repeat.length],
            sorted(positions[i] for i in repeat.suffixes),
        )
        for repeat in iter_maximal_repeats(suffixes, preceding_bytes, min_length)
    ]
    assert sorted(actual) == sorted(
        reference_maximal_repeats(texts, min_length).items()
    )


@pytest.mark.parametrize("part_size", [17, 10**6])
def test_bucketed_maximal_repeats_match_brute_force(spark, monkeypatch, part_size):
    monkeypatch.setattr(arrays, "_PART_SIZE", part_size)
    texts = make_overlapping_texts(0, 30, 60)
    texts.append(texts[-1])
    actual = collect_rows(
        find_maximal_repeats(make_documents_df(spark, texts), 12, bucket_size=10**6)
    )
    expected = [
        (hashlib.md5(substring).digest(), len(substring), *position)
        for substring, positions in reference_maximal_repeats(
            [t.encode() for t in texts], 12
        ).items()
        for position in positions
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


@pytest.mark.parametrize(
    "size, bucket_size", [(3, 1000), (21, 1000), (40, 3), (200, 4)]
)
def test_removal_matches_brute_force(spark, size, bucket_size):
    texts = make_overlapping_texts(size, 60, 3 * size)
    assert_removal_matches_reference(spark, texts, size, bucket_size=bucket_size)


def test_removes_repeats_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(arrays, "_PART_SIZE", 23)
    assert_removal_matches_reference(
        spark, make_overlapping_texts(5, 60, 120), 40, bucket_size=6
    )


def test_skewed_passage_is_split_across_small_buckets(spark, strained, monkeypatch):
    passage = make_prose("hot", 60)
    texts = [
        f"{make_prose(n // 2, 30)} {passage} {make_prose(-n - 1, 30)}"
        for n in range(150)
    ]
    texts += [make_prose("copy", 100)] * 50
    bucket_sizes, map_pieces = [], repeats.map_pieces

    def spy_map_pieces(df, *args, grouped_by=None):
        if grouped_by:
            bucket_sizes.extend(
                row["count"] for row in collect_rows(df.groupBy(grouped_by).count())
            )
        return map_pieces(df, *args, grouped_by=grouped_by)

    monkeypatch.setattr(repeats, "map_pieces", spy_map_pieces)
    assert_removal_matches_reference(spark, texts, 200, bucket_size=10)
    assert max(bucket_sizes) < 10


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    first, second, third = (make_prose(seed, 100)[:200] for seed in range(3))
    texts = [f"<{first}>", f"[{first}]", f"<{second[:199]}>", f"[{second[:199]}]"]
    texts += [third[:100], third[100:], third]
    actual = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts, partitions=1))
    )
    assert [actual[n]["text"] for n in range(7)] == ["<>", "[]", *texts[2:]]
    assert actual[0]["removed_spans"] == [{"start": 1, "end": 201}]


def test_handles_very_long_texts(spark):
    long_text = make_prose("long", 60_000)
    texts = [
        long_text,
        f"{long_text[1000:200_000]} ends",
        "x" * 200_000,
        make_prose("own", 30_000),
    ]
    assert_removal_matches_reference(spark, texts, 200)


def test_handles_edge_case_rows(spark):
    shared, duplicated, unique = (make_prose(seed, 60) for seed in range(3))
    rows = [(0, None), (1, ""), (None, f"é{shared}"), (2, f"ũ{shared}"), (2, unique)]
    rows += [(3, duplicated), (3, duplicated)]
    actual = collect_rows(
        remove_repeats(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert Counter(
        (row["doc_id"], row["text"], row["kept_bytes"]) for row in actual
    ) == {
        (0, None, b""): 1,
        (1, "", b""): 1,
        # Both leading characters end in the same UTF-8 byte, which is removed with the repeat.
        (None, "", b"\xc3"): 1,
        (2, "", b"\xc5"): 1,
        (2, unique, unique.encode()): 1,
        (3, "", b""): 2,
    }
    assert_extra_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
