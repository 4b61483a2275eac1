"""Helpers for generating synthetic text and the edge cases that every operator must handle."""

import os
import random
from itertools import product

from tests.support import make_df, collect_rows

SCHEMA = "doc_id bigint, text string"

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ti mo ru sen pa lo ni ba ke su ta".split(),
    "bb": "ör sch eit ung ber zu ach ie lich ver ge ü".split(),
    "cc": "жа ми ро ну ст ва ли ко да пе ты ще".split(),
}

# Names that operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id text_hash document spans rest start end anchor digest keeper node score size queue row "
    "position lot labels features n_items similarity class_size rejected _salt _size"
).split()


def words(seed, count, language="aa"):
    """Generate random words, a few of which are very frequent, as in real text."""
    syllables = SYLLABLES[language]
    vocabulary = syllables * 100 + [
        "".join(parts) for parts in product(syllables, repeat=3)
    ]
    return random.Random(str(seed)).choices(vocabulary, k=count)


def make_prose(seed, word_count, language="aa"):
    return " ".join(words(seed, word_count, language))


def make_documents_df(spark, texts, partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return make_df(spark, rows, SCHEMA).coalesce(partitions)


def with_conflicting_columns(documents):
    extra_columns = [f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return documents.selectExpr("*", *extra_columns, "'mine' AS `odd.name`")


def assert_extra_columns_preserved(rows, replaced=()):
    preserved_columns = {*CONFLICTING_COLUMN_NAMES, "odd.name"} - set(replaced)
    assert {row[name] for row in rows for name in preserved_columns} == {"mine"}
    assert "mine" not in [row[name] for row in rows for name in replaced]


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def get_corpus_path(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
