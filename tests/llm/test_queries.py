"""Tests for the corpus queries against reference SQL and held-out labels."""

import zlib
from collections import Counter
from statistics import mean

import duckdb
import pytest

from paperlake.llm import queries, statements
from paperlake.llm.corpus import read_table
from paperlake.llm.toxicity import CUE_WORDS, score_toxicity, train_classifier_chain
from tests.llm.corpus import collect_by_doc_id, get_corpus_path
from tests.support import assert_same_rows, collect_rows


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_repeat_removal, statements.EXACT_REPEAT_REMOVAL_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_repeat_removal", "archived_pages"],
)
def test_query_matches_reference_sql(spark, query, statement):
    corpus_dir = get_corpus_path("sf0.001")
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    sql_result = conn.sql(statement)
    expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(collect_rows(query(spark, corpus_dir)), expected)


def test_language_accuracy_on_held_out_set(spark):
    corpus_dir = get_corpus_path("sf0.01")
    expected = collect_by_doc_id(read_table(spark, corpus_dir, "documents"))
    actual = collect_by_doc_id(queries.document_languages(spark, corpus_dir))
    held_out_ids = [n for n in expected if hash_bucket(n, 3) == 1]
    assert [n for n in expected if actual[n]["held_out"]] == held_out_ids
    assert (
        mean(actual[n]["lang_pred"] == expected[n]["lang"] for n in held_out_ids) > 0.95
    )
    assert mean(actual[n]["rejected"] for n in held_out_ids) < 0.05


def test_quality_accuracy_on_held_out_set(spark):
    corpus_dir = get_corpus_path("sf0.01")
    expected = collect_by_doc_id(read_table(spark, corpus_dir, "labels"))
    actual = collect_by_doc_id(queries.quality_scores(spark, corpus_dir))
    held_out_ids = [n for n in expected if hash_bucket(n, 5) == 0]
    assert [n for n in expected if actual[n]["held_out"]] == held_out_ids
    assert (
        mean(actual[n]["predicted"] == expected[n]["quality"] for n in held_out_ids)
        > 0.95
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark):
    corpus_dir = get_corpus_path("sf0.1")
    documents_df, labels_df = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    chain = train_classifier_chain(
        documents_df, labels_df.filter("doc_id % 4 > 0").drop("quality"), CUE_WORDS
    )
    held_out_df = documents_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    scored_df = score_toxicity(held_out_df, chain)
    confusion_matrix = Counter(scored_df.selectExpr("toxic", "p_toxic > 0.5").collect())
    assert confusion_matrix[1, True] > 9 * max(
        confusion_matrix[1, False], confusion_matrix[0, True]
    )
