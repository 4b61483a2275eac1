"""Tests for DartMinHash estimates and near-duplicate clusters against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paperlake.llm import near_duplicates
from paperlake.llm.arrays import Ragged, sizes_to_offsets, splitmix64
from paperlake.llm.darts import WeightedSets, signatures, weighted_jaccard
from paperlake.llm.links import SimilarityGraph
from paperlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, get_physical_plan, collect_rows, settings


def make_weighted_sets(*weights):
    """Build one weighted set per dense weight vector, omitting zero-weight elements."""
    indices = [np.flatnonzero(row) for row in weights]
    elements = Ragged(
        splitmix64(np.concatenate(indices)), sizes_to_offsets([*map(len, indices)])
    )
    return WeightedSets(elements, np.concatenate([row[row > 0] for row in weights]))


def reference_clusters(texts):
    def get_shingle_weights(text):
        tokens = text.lower().split()
        counts = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    sets, cluster_ids = [*map(get_shingle_weights, texts)], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (sets[a] & sets[b]).total() / (sets[a] | sets[b]).total() >= 0.8:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_variants(seed, num_words, num_variants, edit_counts):
    """Yield variants of one text, each replacing a number of words sampled from `edit_counts`."""
    base_words = words(seed, num_words)
    rng = random.Random(seed)
    for variant_id in range(num_variants):
        edit_positions = rng.sample(range(num_words), rng.choice(edit_counts))
        yield " ".join(
            f"new{variant_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )


def make_borderline_texts():
    sliding_words = words("drift", 400)
    boilerplate = make_prose("boilerplate", 100)
    return [
        *make_variants("close", 120, 30, [1, 2, 3]),
        *make_variants("apart", 100, 30, [2]),
        *(" ".join(sliding_words[i : i + 100]) for i in range(0, 300, 9)),
        *(f"{boilerplate} {make_prose(n, n)}" for n in range(60, 5, -3)),
        *(
            make_prose("refrain", 20) + f" {make_prose('refrain', 20)}" * n
            for n in (1, 2, 3, 30)
        ),
        *(make_prose(n, 50) for n in range(100, 110)),
    ]


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    left = rng.exponential(scale, 200) * (rng.random(200) < 0.9)
    right = left * rng.uniform(0.3, 2, 200) * (rng.random(200) < 0.9)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert weighted_jaccard(
        make_weighted_sets(left), make_weighted_sets(right)
    ) == pytest.approx([expected])
    left_signature, right_signature = signatures(make_weighted_sets(left, right), 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_fully_populated_and_independent_of_batch():
    weights = [np.arange(size) + 1.0 for size in range(1, 60)]
    batched = signatures(make_weighted_sets(*weights), 125)
    assert batched.all()
    assert np.array_equal(
        batched, [signatures(make_weighted_sets(row), 125)[0] for row in weights]
    )


def test_clusters_match_all_pairs_reference(spark, strained):
    texts = make_borderline_texts()
    texts += texts[:1] * 40
    expected = reference_clusters(texts)
    actual = collect_by_doc_id(cluster_near_duplicates(make_documents_df(spark, texts)))
    assert [actual[n]["class_id"] for n in range(len(texts))] == expected
    assert all(
        row["class_size"] == expected.count(row["class_id"]) for row in actual.values()
    )


def test_exact_search_alone_finds_all_clusters(spark):
    texts = make_borderline_texts()
    nodes_df = make_documents_df(spark, texts).withColumnRenamed("doc_id", "node")
    graph = SimilarityGraph(
        nodes_df, make_df(spark, [], "left bigint, right bigint"), 5, 0.8
    )
    graph.complete(nodes_df.select("node"))
    component_by_node = dict(graph.with_component(nodes_df.select("node")).collect())
    components = [component_by_node[node] for node in range(len(texts))]
    assert [
        components.index(component) for component in components
    ] == reference_clusters(texts)


def test_large_clusters_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    boilerplate = make_prose("boilerplate", 100)
    texts = [*make_variants("hot", 200, 500, [1])]
    texts += [f"{boilerplate} {make_prose(n, 25)}" for n in range(500)]
    pair_counts = []
    original_linked = SimilarityGraph._linked

    def spy_linked(graph, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_linked(graph, pairs)

    monkeypatch.setattr(SimilarityGraph, "_linked", spy_linked)
    assert sorted(
        collect_by_doc_id(drop_near_duplicates(make_documents_df(spark, texts)))
    ) == [0, *range(500, 1000)]
    assert sum(pair_counts) < 5 * len(texts)


def test_band_leader_selection_uses_one_shuffle_when_broadcast_is_disabled(
    spark, monkeypatch
):
    plans = []
    with_group_aggregates = near_duplicates.with_group_aggregates

    def capture_plan(*args, **kwargs):
        result_df = with_group_aggregates(*args, **kwargs)
        plans.append(get_physical_plan(result_df))
        return result_df

    monkeypatch.setattr(near_duplicates, "with_group_aggregates", capture_plan)
    text = make_prose("original", 100)
    rows = [
        (1, text),
        (1, text),
        (1, f"{text} more"),
        (None, f"{text} too"),
        (2, None),
        (3, ""),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(cluster_near_duplicates(make_documents_df(spark, rows)))
    assert Counter((row["class_id"], row["class_size"]) for row in actual) == {
        (1, 4): 4,
        (2, 2): 2,
    }
    (plan,) = plans
    assert plan.count(") Exchange") == 1 and "Join" not in plan


def test_handles_edge_case_rows(spark):
    tokens = [f"w{n}" for n in range(14)]
    long_text = make_prose("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (None, "two\tWORDS"),
        (5, "two"),
    ]
    # Docs 6 and 7 share 8 of 10 shingles, exactly the threshold; docs 7 and 8 share only 6 of 8.
    rows += [
        (6, " ".join(tokens)),
        (7, " ".join(tokens[:12])),
        (8, " ".join(tokens[:10])),
    ]
    rows += [
        (9, long_text),
        (9, long_text),
        (10, f"{long_text} more"),
        (9, long_text[:100_000]),
        (None, "alone"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_rows(cluster_near_duplicates(documents_df))
    assert Counter(
        (row["doc_id"], row["class_id"], row["class_size"]) for row in actual
    ) == Counter(
        [
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (4, 4, 2),
            (None, 4, 2),
            (5, 5, 1),
            (6, 6, 2),
            (7, 6, 2),
        ]
        + [(8, 8, 1), (9, 9, 3), (9, 9, 3), (10, 9, 3), (9, 9, 1), (None, None, 1)]
    )
    assert_extra_columns_preserved(actual, replaced=["class_size"])

    deduplicated = collect_rows(drop_near_duplicates(documents_df))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 4, 5, 6, 8, 9, 9, None]
    )
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
