"""Test the models by their accuracy on held-out papers or against brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pytest

from paperlake.models import naive_bayes
from paperlake.models.categories import predict_main_category
from paperlake.models.forecast import forecast_volumes
from paperlake.models.related import find_related_papers
from paperlake.models.topics import assign_topics
from paperlake.sources.capture import stored_papers
from tests import plain
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    load_test_capture,
    make_papers_df,
    collect_rows,
    settings,
)

TRAIN_TEST_CUTOFF = datetime(2023, 7, 1)


def is_labelled(paper):
    return not plain.is_blank(paper["primary_category"])


def is_early(paper):
    return (plain.time_of(paper) or TRAIN_TEST_CUTOFF) < TRAIN_TEST_CUTOFF


def test_main_category_prediction(capture):
    papers = capture.table("stored_papers")
    train_counts = Counter(
        p["primary_category"] for p in papers if is_labelled(p) and is_early(p)
    )
    held_out = [
        p for p in papers if train_counts and not (is_labelled(p) and is_early(p))
    ]
    result = capture.result("primary_category_prediction")
    assert len(result) == len(held_out)
    actual = {row["paper_id"]: row["actual_category"] for row in result}
    assert actual == {
        paper["paper_id"]: paper["primary_category"] for paper in held_out
    }
    assert all(
        r["predicted_category"] in train_counts and 0 <= r["confidence"] <= 1
        for r in result
    )
    if train_counts.total() >= 1000:
        ((majority_class, _),) = train_counts.most_common(1)
        hits = sum(
            row["actual_category"] == row["predicted_category"] for row in result
        )
        assert hits >= 3 * list(actual.values()).count(majority_class)


def test_prediction_trains_on_single_paper_without_text(spark):
    empty_paper = {"title": None, "summary": "", "published": "2022-01-01T00:00:00Z"}
    papers_df = make_papers_df(spark, [empty_paper, {"primary_category": "unseen"}])
    (row,) = collect_rows(predict_main_category(papers_df))
    assert (row["predicted_category"], row["confidence"]) == ("cogn.RS", 1.0)


def test_prediction_learns_rare_categories_and_words(spark):
    def make_paper(label, title, year):
        published = f"{year}-01-01T00:00:00Z"
        return dict(
            primary_category=f"c{label}", title=title, summary=None, published=published
        )

    train = [
        make_paper(n, " ".join(f"w{n}x{i}" for i in range(8)), 2022)
        for n in range(1_200)
    ]
    held_out = [make_paper(n, f"w{n}x{n % 8}", 2024) for n in range(1_200)]
    predictions_df = predict_main_category(make_papers_df(spark, train + held_out))
    assert (
        predictions_df.filter("actual_category = predicted_category").count() == 1_200
    )


def test_confidence_matches_manual_calculation(spark, strained):
    base = {"summary": None, "published": "2022-01-01T00:00:00Z"}
    train = [
        base | {"title": t, "primary_category": c}
        for t, c in (("a a b", "A"), ("b", "B"))
    ]
    papers_df = make_papers_df(
        spark, [*train, train[1], {"title": "a b b unknown", "summary": None}]
    )
    # Smoothing adds 0.1 for each of the two words, and once for all out-of-vocabulary words.
    score_a = 1 * 2.1 * 1.1**2 / 3.3**3
    score_b = 2 * 0.1 * 2.1**2 / 2.3**3
    (row,) = collect_rows(predict_main_category(papers_df))
    assert row["predicted_category"] == "B"
    assert row["confidence"] == pytest.approx(score_b / (score_a + score_b))


def test_model_too_large_to_broadcast_shuffles_only_rare_words(spark):
    def make_paper(paper_no, year):
        title = "the " * 20 + f"w{paper_no}"
        published = f"{year}-01-01T00:00:00Z"
        category = f"c{paper_no % 2}"
        return dict(
            primary_category=category, title=title, summary=None, published=published
        )

    papers_df = make_papers_df(
        spark, [make_paper(n, year) for n in range(30) for year in (2022, 2024)]
    )
    expected = collect_rows(predict_main_category(papers_df))
    with (
        settings(spark, {"spark.paperlake.broadcastRows": "2"}),
        patch.object(naive_bayes, "lookup", wraps=naive_bayes.lookup) as lookup_spy,
    ):
        assert_same_rows(collect_rows(predict_main_category(papers_df)), expected)
    shuffled_df = lookup_spy.call_args_list[0].args[0]
    assert collect_sorted_column(shuffled_df, "word") == sorted(
        f"w{i}" for i in range(30)
    )


def test_cross_list_suggestion(capture):
    def get_cross_lists(paper):
        return set(plain.distinct_non_blank(paper["categories"])) - {
            paper["primary_category"]
        }

    papers = [
        p for p in capture.table("stored_papers") if is_labelled(p) and plain.time_of(p)
    ]
    train_counts = Counter(
        name for paper in filter(is_early, papers) for name in get_cross_lists(paper)
    )
    suggestions = defaultdict(list)
    for row in sorted(
        capture.result("cross_list_suggestion"), key=lambda row: row["rank_no"]
    ):
        suggestions[row["paper_id"]].append(row)
    hits = baseline_hits = 0
    for paper in (paper for paper in papers if not is_early(paper)):
        candidates = [
            name
            for name, _ in train_counts.most_common()
            if name != paper["primary_category"]
        ]
        rows = suggestions.pop(paper["paper_id"], [])
        names = [row["suggested_category"] for row in rows]
        assert [row["rank_no"] for row in rows] == [1, 2, 3][: len(candidates)]
        assert len(set(names) & set(candidates)) == len(rows)
        assert [row["is_listed"] for row in rows] == [
            name in get_cross_lists(paper) for name in names
        ]
        hits += sum(row["is_listed"] for row in rows)
        baseline_hits += len(get_cross_lists(paper) & set(candidates[:3]))
    assert not suggestions
    if sum(map(is_early, papers)) >= 1000:
        assert hits >= 1.5 * baseline_hits


def test_topics(capture):
    papers = {paper["paper_id"]: paper for paper in capture.table("stored_papers")}
    result = capture.result("paper_topic_clusters")
    topics = defaultdict(list)
    assert sorted(row["paper_id"] for row in result) == sorted(papers)
    for row in result:
        topic = row["topic_no"], row["topic_size"], row["topic_words"]
        topics[topic].append(papers[row["paper_id"]])
    assert not any(map(plain.words_of, topics.pop((None, None, None), [])))
    assert len({topic_no for topic_no, _, _ in topics}) == len(topics)
    majority_count = 0
    for (topic_no, size, description), members in topics.items():
        words = description.split(" ")
        vocabulary = {w for p in members for w in plain.words_of(p)}
        assert (
            0 <= topic_no < 30
            and size == len(members)
            and all(map(plain.words_of, members))
        )
        assert 1 <= len(words) == len(vocabulary & set(words)) <= 5
        label_counts = Counter(
            paper["primary_category"] for paper in filter(is_labelled, members)
        )
        majority_count += max(label_counts.values(), default=0)
    overall_counts = Counter(
        paper["primary_category"] for paper in filter(is_labelled, papers.values())
    )
    if overall_counts.total() >= 1000:
        assert majority_count >= 2 * max(overall_counts.values())


def test_identical_papers_form_one_topic(spark):
    topics_df = assign_topics(
        make_papers_df(spark, [{"title": "alike", "summary": None}] * 3)
    )
    assert {(row.topic_size, row.topic_words) for row in topics_df.collect()} == {
        (3, "alike")
    }


def test_volume_forecast(capture):
    check_forecast(capture)


def test_forecast_beats_mean_baseline_on_large_dataset(spark):
    assert check_forecast(load_test_capture(spark, "sf0.1")) >= 10_000


def check_forecast(capture):
    """Validate the forecast and return the number of papers in its training period."""
    monthly_counts = Counter(
        (paper["primary_category"], plain.get_year_month(paper))
        for paper in capture.table("stored_papers")
        if paper["primary_category"] is not None and plain.time_of(paper)
    )
    train_counts = Counter()
    for (category, month), count in monthly_counts.items():
        if "2021-01" <= month <= "2023-09":
            train_counts[category] += count
    result = capture.result("category_volume_forecast")
    assert sorted(
        (r["primary_category"], r["year_month"], r["actual_count"]) for r in result
    ) == [
        (category, month, monthly_counts[category, month])
        for category in sorted(train_counts)
        for month in ("2023-10", "2023-11", "2023-12")
    ]
    assert all(0 <= row["forecast_count"] < math.inf for row in result)
    if train_counts.total() >= 10_000:
        error = sum(abs(row["actual_count"] - row["forecast_count"]) for row in result)
        baseline_error = sum(
            abs(r["actual_count"] - train_counts[r["primary_category"]] / 33)
            for r in result
        )
        assert error <= 0.9 * baseline_error
    return train_counts.total()


def test_forecast_fits_trend_and_seasonality_without_data_leakage(spark):
    def get_volume(month):
        return round((20 + month) * (1.5 if month % 12 == 9 else 1))

    papers = [
        {"published": f"{2021 + month // 12}-{month % 12 + 1}-15T00:00:00Z"}
        for month in range(36)
        for _ in range(get_volume(month) if month < 33 else 1)
    ]
    result = (
        forecast_volumes(make_papers_df(spark, papers)).orderBy("year_month").collect()
    )
    expected = [get_volume(month) for month in (33, 34, 35)]
    assert [row.forecast_count for row in result] == pytest.approx(expected, rel=0.03)


def check_similarity_ratio(papers, result):
    """Validate each neighbour and return their total similarity relative to the exact top five."""
    term_counts = [Counter(plain.words_of(paper)) for paper in papers]
    doc_freq = Counter(word for word_counts in term_counts for word in word_counts)
    word_index = {word: index for index, word in enumerate(doc_freq)}
    vectors = np.zeros((len(papers), len(doc_freq)))
    for vector, word_counts in zip(vectors, term_counts):
        for word, count in word_counts.items():
            vector[word_index[word]] = count * math.log(len(papers) / doc_freq[word])
        vector /= np.linalg.norm(vector) or 1
    cosines = vectors @ vectors.T.copy()
    np.fill_diagonal(cosines, 0)

    paper_index = {p["paper_id"]: i for i, p in enumerate(papers)}
    neighbours = defaultdict(dict)
    for row in sorted(result, key=lambda row: row["rank_no"]):
        similarities = neighbours[row["paper_id"]]
        expected = cosines[paper_index[row["paper_id"]], paper_index[row["related_id"]]]
        assert expected > 0 and row["similarity"] == pytest.approx(expected)
        assert row["similarity"] <= min(similarities.values(), default=math.inf)
        similarities[row["related_id"]] = row["similarity"]
        assert row["rank_no"] == len(similarities) <= 5
    optimal_total = sum(np.sort(row)[-5:].sum() for row in cosines)
    return (
        sum(row["similarity"] for row in result) / optimal_total
        if optimal_total
        else 1.0
    )


def test_related_papers(capture):
    result = capture.result("related_papers")
    assert check_similarity_ratio(capture.table("stored_papers"), result) >= 0.8


def test_related_papers_search_iterates_until_target_quality(spark, sample):
    result = collect_rows(
        find_related_papers(stored_papers(spark, sample.folder), quality=0.999)
    )
    assert check_similarity_ratio(sample.table("stored_papers"), result) >= 0.995


def test_related_papers_match_across_partitions_without_aqe(spark):
    paired_papers = [{"title": f"w{i // 2}", "summary": None} for i in range(40)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert find_related_papers(make_papers_df(spark, paired_papers)).count() == len(
            paired_papers
        )


def test_low_weight_words_generate_candidates_in_first_pass(spark):
    # Each paper shares its three highest-weighted words with other papers, and only the
    # lower-weighted ones with its nearest neighbour.
    def make_title(paper_no):
        top_words = [f"s{(paper_no + 2 * offset) % 600}" for offset in range(3)] * 2
        return " ".join(top_words + [f"w{paper_no // 2}x{word}" for word in range(30)])

    papers_df = make_papers_df(
        spark, [{"title": make_title(n), "summary": None} for n in range(600)]
    )
    result = collect_rows(find_related_papers(papers_df, size=1, quality=0, stretch=32))
    assert (
        sum(
            int(r["paper_id"][1:]) // 2 == int(r["related_id"][1:]) // 2 for r in result
        )
        > 570
    )


def test_related_papers_match_within_large_duplicate_group(spark):
    duplicates = [{"title": "same words", "summary": None}] * 3_000
    others = [{"title": f"other w{i % 7}", "summary": None} for i in range(70)]
    result = collect_rows(
        find_related_papers(make_papers_df(spark, duplicates + others))
    )
    assert len(result) >= 0.99 * 5 * len(duplicates + others)
    assert [row["similarity"] for row in result] == pytest.approx([1.0] * len(result))
