"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from paperlake.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from paperlake.workspace import materialize
from tests.llm.corpus import make_prose, with_conflicting_columns
from tests.support import add_parquet_file, make_df, get_physical_plan, collect_rows

ITEM = make_prose("item", 20)
PASSAGE = make_prose("passage", 60)


def document(doc_id, text, lang="aa", source="web"):
    return dict(
        zip(DOCUMENT_COLUMNS, (doc_id, text, lang, source, text and len(text) or 0))
    )


CLEAN_DOCUMENTS = [
    document(n, make_prose(n, 80, lang), lang, lang)
    for n, lang in enumerate(["aa", "bb"] * 15)
]
CLEAN_DOCUMENTS += [
    document(None, make_prose("no id", 80), None, None),
    document(30, make_prose("long", 50_000)),
]
DIRTY_DOCUMENTS = [
    document(40, None),
    document(41, ""),
    document(42, "404 - 500"),
    CLEAN_DOCUMENTS[0],
    document(50, CLEAN_DOCUMENTS[2]["text"]),
    document(51, CLEAN_DOCUMENTS[4]["text"] + " more"),
    document(60, f"{make_prose(60, 80)}<{PASSAGE}"),
    document(61, f"{PASSAGE}>{make_prose(61, 80)}"),
    document(62, f"{PASSAGE}\n"),
    document(70, f"{make_prose(70, 40)} {ITEM.upper()} {make_prose(71, 40)}"),
]


def write_corpus(corpus_dir, documents):
    add_parquet_file(corpus_dir / "documents.parquet", documents, SCHEMAS["documents"])
    add_parquet_file(
        corpus_dir / "benchmark.parquet",
        [{"item_id": 1, "text": ITEM}],
        SCHEMAS["benchmark"],
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    documents_df, dropped_ids = (
        make_df(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS, SCHEMAS["documents"]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(
            stage(spark, with_conflicting_columns(documents_df), corpus_dir)
        )
        assert result_df.dtypes == documents_df.dtypes
        before, after = (
            Counter(row["doc_id"] for row in collect_rows(df))
            for df in (documents_df, result_df)
        )
        documents_df, dropped_ids = result_df, [*dropped_ids, sorted(before - after)]
    assert dropped_ids == [[40, 41, 42], [0, 50, 51], [62], [70]]

    trimmed_documents = [
        document(60, f"{make_prose(60, 80)}<"),
        document(61, f">{make_prose(61, 80)}"),
    ]
    expected = [
        row | {"lang": row["lang"] or "aa"}
        for row in CLEAN_DOCUMENTS + trimmed_documents
    ]
    assert sorted(collect_rows(documents_df), key=str) == sorted(expected, key=str)

    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, corpus_dir).orderBy("position")
    )
    assert all(
        {name: row[name] for name in DOCUMENT_COLUMNS} in expected for row in mixed_rows
    )
    copies = Counter(row["doc_id"] for row in mixed_rows)
    assert len(copies) == len(expected) and max(copies.values()) == 2


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "epoch", "position"]
    assert mixed_df.count() == 0


@pytest.mark.parametrize("stage", ["keep_clear_languages", "cut_repeated_passages"])
def test_filtering_on_udf_output_evaluates_udf_once(spark, stage):
    result_df = getattr(corpus_pipeline, stage)(
        spark, make_df(spark, CLEAN_DOCUMENTS, SCHEMAS["documents"]), ""
    )
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", get_physical_plan(result_df))) == 1
    )
