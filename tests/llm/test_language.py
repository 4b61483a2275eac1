"""Tests for language identification on held-out texts and low-confidence rejection."""

import pytest

from paperlake.llm.language import identify_language, train_dictionaries
from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def make_examples_df(spark, rows):
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    return make_df(spark, records, f"{SCHEMA}, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, make_prose(n, 200, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        (None, make_prose(99, 50), "aa"),
        (90, None, "dd"),
        (91, "12", "ee"),
        (92, "word", None),
    ]
    return with_conflicting_columns(
        make_examples_df(spark, rows + edge_cases + rows[:2])
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def test_dictionaries_are_bounded_and_deterministic(examples, dictionaries):
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert train_dictionaries(examples.repartition(5)) == dictionaries
    assert len(train_dictionaries(examples, excerpts_per_language=2)["aa"]) <= 512
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(examples, max_languages=2)


def test_identifies_held_out_texts_ignoring_case_and_symbols(spark, dictionaries):
    languages = [*SYLLABLES] * 10
    texts = [
        make_prose(f"new {n}", 8 + 10 * n, lang) for n, lang in enumerate(languages)
    ]
    texts += [text.upper().replace(" ", "!! 42 ") for text in texts]
    actual = collect_by_doc_id(
        identify_language(make_documents_df(spark, texts), dictionaries)
    )
    assert [actual[n]["lang_pred"] for n in range(60)] == languages * 2
    assert all(
        not row["rejected"] and 0.5 < row["score"] <= 1 for row in actual.values()
    )


def test_long_text_is_not_truncated(spark, dictionaries):
    text = f"{make_prose(1, 5_000)} {make_prose(2, 60_000, 'bb')}"
    (actual,) = collect_rows(
        identify_language(make_documents_df(spark, [text]), dictionaries)
    )
    assert actual["lang_pred"] == "bb"


def test_low_margin_rows_are_rejected_but_keep_prediction(spark, dictionaries):
    documents_df = make_documents_df(
        spark, [make_prose("new", 100), "ελληνικό κείμενο σε άγνωστη γλώσσα"]
    )
    tied_dictionaries = dictionaries | {"zz": dictionaries["aa"]}
    actual = collect_by_doc_id(identify_language(documents_df, tied_dictionaries))
    assert (actual[0]["lang_pred"], actual[0]["margin"], actual[0]["rejected"]) == (
        "aa",
        0,
        True,
    )
    assert actual[1]["rejected"] and actual[1]["lang_pred"] in tied_dictionaries


def test_handles_edge_case_rows(spark, dictionaries):
    rows = [(0, None), (1, ""), (None, "12 + 3 = ½ …"), (1, "")]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_rows(identify_language(documents_df, dictionaries))
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in actual] == [
        ("und", 0, True)
    ] * 4
    assert_extra_columns_preserved(actual, replaced=["score", "rejected"])


def test_handles_empty_training_and_inference_input(spark, dictionaries):
    assert train_dictionaries(make_examples_df(spark, [])) == {}
    assert (
        collect_by_doc_id(identify_language(make_documents_df(spark, ["word"]), {}))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert identify_language(make_documents_df(spark, []), dictionaries).collect() == []
