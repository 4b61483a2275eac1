"""Tests for the toxicity classifier chain on held-out texts. All abusive words are synthetic."""

import numpy as np
import pytest

from paperlake.llm import lasso
from paperlake.llm.arrays import Ragged
from paperlake.llm.toxicity import (
    fit_chain_models,
    score_toxicity,
    train_classifier_chain,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labels(doc_id):
    insult, threat = doc_id % 7 == 0, doc_id % 11 == 0
    return {
        "doc_id": doc_id,
        "insult": +insult,
        "threat": +threat,
        "toxic": +(insult or threat),
    }


def make_document(doc_id):
    """Build a text matching the labels for `doc_id`. Insults share a stem but have unique suffixes."""
    labels = make_labels(doc_id)
    toxic_text = f"Grumbl{doc_id}! " * labels["insult"] + "zapzap " * labels["threat"]
    return f"{make_prose(doc_id, 60)} {toxic_text}{make_prose(-doc_id, 20)}"


@pytest.fixture(scope="module")
def chain(spark):
    documents_df = make_documents_df(
        spark, [make_document(n) for n in range(400)] + [None]
    )
    rows = [make_labels(n) for n in range(401)] + [
        make_labels(7),
        {"doc_id": 1},
        {"toxic": 1},
    ]
    return train_classifier_chain(
        with_conflicting_columns(documents_df), make_df(spark, rows, LABELS_SCHEMA)
    )


def test_predicts_categories_for_held_out_texts(spark, chain):
    doc_ids = range(1000, 1200)
    documents_df = make_documents_df(spark, [(n, make_document(n)) for n in doc_ids])
    actual = collect_by_doc_id(score_toxicity(documents_df, chain))
    for category in chain:
        assert [actual[n][f"p_{category}"] > 0.5 for n in doc_ids] == [
            make_labels(n)[category] for n in doc_ids
        ]
    assert [len(model.input_weights) for model in chain.values()] == [0, 1, 2]


def test_downstream_model_uses_upstream_predictions_for_rare_label():
    row_ids = np.arange(3000)
    # The first 600 rows have one of 30 predictive terms, and every row has one unique term.
    signal_terms = np.where(row_ids < 600, row_ids % 30, 30)
    terms = Ragged(
        np.column_stack([signal_terms, row_ids + 99]).ravel().astype("i4"),
        np.r_[:6001:2],
    )
    labels = np.column_stack([row_ids < 600, row_ids < 60])
    _, downstream_model = fit_chain_models(terms, labels, folds=5)
    assert len(downstream_model.terms) == 0 and downstream_model.input_weights[0] > 2


def test_downstream_models_are_fitted_on_out_of_fold_predictions(monkeypatch):
    row_ids = np.arange(300)
    # Only three rows contain term 0, so a model that holds out any of them cannot learn it.
    signal_terms = np.minimum(row_ids // 3, 1)
    terms = Ragged(
        np.column_stack([signal_terms, row_ids + 9]).ravel().astype("i4"), np.r_[:601:2]
    )
    captured_inputs, original_fit = [], lasso.fit
    monkeypatch.setattr(
        lasso,
        "fit",
        lambda *args: captured_inputs.append(args[1]) or original_fit(*args),
    )
    upstream_model, _ = fit_chain_models(
        terms, np.column_stack([row_ids < 3] * 2), folds=5
    )
    assert upstream_model.probabilities(terms, np.empty((300, 0)))[:3].min() > 0.5
    assert captured_inputs[-1][:3].max() < 0.1


def test_cue_words_derive_categories_from_single_label(spark):
    documents_df = make_documents_df(spark, [make_document(n) for n in range(400)])
    labels_df = make_df(
        spark, [make_labels(n) for n in range(300)], LABELS_SCHEMA
    ).select("doc_id", "toxic")
    chain = train_classifier_chain(
        documents_df, labels_df, {"threat": "blorp ZAPZAP", "unseen": "blorp"}
    )
    actual = collect_by_doc_id(score_toxicity(documents_df, chain))
    assert list(chain) == ["threat", "unseen", "toxic"]
    for category in chain:
        expected = [make_labels(n).get(category, 0) for n in range(400)]
        assert [actual[n][f"p_{category}"] > 0.5 for n in range(400)] == expected


def test_handles_edge_case_rows(spark, chain):
    long_text = make_prose(1, 60_000)
    rows = [
        (0, None),
        (1, ""),
        (None, "zapzap"),
        (2, long_text),
        (2, long_text),
        (3, f"{long_text} zapzap"),
    ]
    actual = collect_rows(
        score_toxicity(with_conflicting_columns(make_documents_df(spark, rows)), chain)
    )
    assert len(actual) == 6
    assert {row["doc_id"] for row in actual if row["p_toxic"] > 0.5} == {None, 3}
    assert_extra_columns_preserved(actual)


def test_handles_empty_training_and_inference_input(spark, chain):
    untrained = train_classifier_chain(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_by_doc_id(
            score_toxicity(make_documents_df(spark, ["word"]), untrained)
        )[0]["p_toxic"]
        == 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []
