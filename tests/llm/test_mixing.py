"""Tests that mix targets match reference water-filling and rows are ordered by finish time."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from paperlake.llm.mixing import assign_round_robin_weights, plan_mix
from tests.llm.corpus import (
    SCHEMA,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, settings


def make_sourced_documents_df(spark, rows):
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return make_df(spark, records, f"{SCHEMA}, source string")


def make_weights_df(spark, pairs):
    rows = [{"source": source, "weight": weight} for source, weight in pairs]
    return make_df(spark, rows, "source string, weight double")


def reference_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        level = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if level * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: level * weights[source] for source in uncapped}
        capped |= newly_capped


def test_mix_is_fairly_interleaved_and_deterministic(spark, strained):
    rng = random.Random(0)
    names = ["B", "a", "b", "c", "～", "😀", None]
    sources = rng.choices(names, [1, 30, 6, 8, 20, 25, 9], k=900)
    sizes = [rng.randrange(40) for _ in sources]
    documents_df = make_sourced_documents_df(
        spark, [(n, "w " * sizes[n], sources[n]) for n in range(900)]
    )
    totals = {
        name: sum(n for n, s in zip(sizes, sources) if s == name) for name in names
    }
    targets = reference_targets(
        totals, dict(zip(names, [3, 1, 2] * 3)), 1.5 * sum(sizes)
    )
    assert 1 < sum(targets[name] == 2 * totals[name] for name in names) < 6

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = assign_round_robin_weights(documents_df, (3, 1, 2))
        mix = plan_mix(documents_df, weights_df, budget_share=1.5, max_epochs=2)
    allocations = collect_by_doc_id(mix.account())
    stream = collect_rows(mix.stream().orderBy("position"))
    copies = Counter(row["doc_id"] for row in stream)
    for n, source in enumerate(sources):
        assert allocations[n] == {
            "doc_id": n,
            "size": sizes[n],
            "source_size": totals[source],
            "target": pytest.approx(targets[source]),
            "taken": sizes[n] * copies[n],
            "copies": min(copies[n], 2),
        }

    end_offsets = list(accumulate(sizes[row["doc_id"]] for row in stream))
    assert [row["position"] for row in stream] == [0, *end_offsets[:-1]]
    assert abs(end_offsets[-1] - 1.5 * sum(sizes)) <= 20
    emitted, finish_times = Counter(), []
    for row in stream:
        assert row["epoch"] == emitted[row["source"]] // totals[row["source"]]
        emitted[row["source"]] += sizes[row["doc_id"]]
        finish_times.append(emitted[row["source"]] / targets[row["source"]])
    assert finish_times == pytest.approx(sorted(finish_times))
    assert all(abs(emitted[name] - targets[name]) < 40 for name in names)

    repartitioned_mix = plan_mix(
        documents_df.repartition(7), weights_df, budget_share=1.5, max_epochs=2
    )
    assert collect_rows(repartitioned_mix.stream().orderBy("position")) == stream


def test_handles_edge_case_rows(spark):
    rows = [(0, None, "a"), (1, " \t\r\n\v\f", "a"), (None, "one\u00a0word", "a")]
    rows += [(2, "two words", None)] * 2 + [
        (3, "w " * 100_000, "b"),
        (4, "x", "c"),
        (5, "x", "d"),
    ]
    weights_df = make_weights_df(
        spark, [("a", 1), (None, 1), ("b", 1), ("b", 2), ("c", 0), ("e", None)]
    )
    mix = plan_mix(
        with_conflicting_columns(make_sourced_documents_df(spark, rows)),
        weights_df,
        9,
        max_epochs=2,
    )
    assert Counter(tuple(row.values()) for row in collect_rows(mix.account())) == {
        (0, 0, 1, 2, 0, 0): 1,
        (1, 0, 1, 2, 0, 0): 1,
        (None, 1, 1, 2, 2, 2): 1,
        (2, 2, 4, 8, 4, 2): 2,
        (3, 100_000, 100_000, 200_000, 200_000, 2): 1,
        (4, 1, 1, 0, 0, 0): 1,
        (5, 1, 1, 0, 0, 0): 1,
    }
    stream = collect_rows(mix.stream())
    assert Counter(row["doc_id"] for row in stream) == {None: 2, 2: 4, 3: 2}
    assert_extra_columns_preserved(stream, replaced=["position"])


def test_handles_empty_input(spark):
    empty_df = make_sourced_documents_df(spark, [])
    mix = plan_mix(empty_df, assign_round_robin_weights(empty_df, [1]))
    assert mix.account().count() == mix.stream().count() == 0
