"""Tests for the attention network's gradient and training on document-level labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from paperlake.llm import attention
from paperlake.llm.arrays import Ragged
from paperlake.llm.quality import score_quality, train_quality_model
from paperlake.llm.samples import BoundedSample
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_df(spark, rows, "doc_id bigint, quality int")


def make_document(doc_id):
    """Build an eight-passage text, with one low-quality passage if `doc_id` is odd."""
    passages = [make_prose(f"{doc_id} {i}", 150)[:511] for i in range(8)]
    if doc_id % 2:
        passages[doc_id // 2 % 8] = passages[0].replace(" ", "$$ ")[:511]
    return " ".join(passages)


@pytest.fixture(scope="module")
def network(spark):
    documents_df = make_documents_df(
        spark, [make_document(n) for n in range(200)] + [None]
    )
    pairs = [(n, 1 - n % 2) for n in range(201)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (999, 0),
    ]
    return train_quality_model(
        with_conflicting_columns(documents_df), make_labels_df(spark, pairs)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    template = attention.fit(bags, labels[:0], seed=0)
    network = attention.Network(
        *(rng.normal(0, 0.4, weights.shape) for weights in template)
    )

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        predicted = attention.forward(perturbed, bags).probabilities
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in (
        attention.compute_gradient(network, bags, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum()
        )


def test_low_quality_passage_lowers_score_and_gets_highest_attention(spark, network):
    doc_ids = range(1000, 1060)
    documents_df = make_documents_df(spark, [(n, make_document(n)) for n in doc_ids])
    actual = collect_by_doc_id(score_quality(documents_df, network))
    assert [actual[n]["score"] < 0.5 for n in doc_ids] == [n % 2 == 1 for n in doc_ids]
    assert all(np.argmax(actual[n]["attention"]) == n // 2 % 8 for n in doc_ids[1::2])


def test_handles_edge_case_rows(spark, network):
    long_text = make_prose(1, 60_000)
    rows = [(0, None), (1, ""), (None, "x"), (2, long_text), (2, long_text)]
    actual = collect_rows(
        score_quality(with_conflicting_columns(make_documents_df(spark, rows)), network)
    )
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == 5 and scores[0] == pytest.approx(scores[1])
    for row in actual:
        assert (
            0 <= row["score"] == pytest.approx(scores[row["doc_id"]])
            and row["score"] <= 1
        )
        assert len(row["attention"]) == len(row["text"] or "") // 512 + 1
        assert sum(row["attention"]) == pytest.approx(1)
    assert_extra_columns_preserved(actual, replaced=["score"])


def test_handles_empty_training_and_inference_input(spark, network):
    untrained = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        collect_by_doc_id(score_quality(make_documents_df(spark, ["word"]), untrained))[
            0
        ]["score"]
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), network).collect() == []


def test_sample_respects_document_and_byte_limits_regardless_of_partitioning(spark):
    documents_df = make_documents_df(spark, [f"{n:010}" for n in range(50)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(100)])

    def sample_features(df, **limits):
        return (
            BoundedSample(**limits)
            .encode(df, labels_df, col("text"))["features"]
            .to_pylist()
        )

    sample = sample_features(documents_df, max_documents=20)
    assert len(sample) == 20
    assert (
        sample_features(documents_df.repartition(7), max_documents=20, max_bytes=55)
        == sample[:5]
    )
