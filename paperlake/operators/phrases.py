"""Match records against search phrases.

A record mentions a phrase if its title, its summary, or one of its authors or categories
contains it, ignoring case. Phrases are ingestion settings, so they are embedded in the query plan
as literals and all matched in one scan, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, contains, explode, lit, lower

from paperlake.functions.text import string_array_literal

SEARCHED_FIELDS = ("title", "summary", "authors", "categories")
MAX_PHRASES = 100_000


def get_tracked_phrases(runs: DataFrame) -> list[str]:
    """Return the distinct search phrases of the runs, sorted."""
    rows = runs.select("phrase").distinct().take(MAX_PHRASES + 1)
    if len(rows) > MAX_PHRASES:
        raise ValueError(
            f"more than {MAX_PHRASES} phrases: match them in several passes"
        )
    return sorted(row.phrase for row in rows)


def mentions_phrase(phrase: str) -> Column:
    """Return whether any searched field contains the phrase; never null."""
    return _contains_phrase(_build_search_text(SEARCHED_FIELDS, [phrase]), lit(phrase))


def field_mentions_phrase(field: str, phrases: Sequence[str]) -> Column:
    """Return whether `field` contains the row's `phrase`, which must be in `phrases`; never null."""
    return _contains_phrase(_build_search_text([field], phrases), col("phrase"))


def match_phrases(records: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return one row per record and `phrase`, with an `is_mentioned` flag.

    Each record's text is lowercased only once.
    """
    return (
        records.withColumn("_text", _build_search_text(SEARCHED_FIELDS, phrases))
        .withColumn("phrase", explode(string_array_literal(phrases)))
        .withColumn("is_mentioned", _contains_phrase(col("_text"), col("phrase")))
        .drop("_text")
    )


def explode_by_phrase(records: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return one row per record and `phrase` that it mentions."""
    return match_phrases(records, phrases).filter("is_mentioned").drop("is_mentioned")


def _build_search_text(fields: Sequence[str], phrases: Sequence[str]) -> Column:
    """Concatenate and lowercase the field values, each prefixed by a separator; '' if there are none.

    The separator is a control character that appears in no phrase, so no match spans two values.
    """
    unused_control_chars = set(map(chr, range(32))).difference(*phrases)
    if not unused_control_chars:
        raise ValueError(
            "the phrases hold every control character: match them in several passes"
        )
    return lower(concat_ws(max(unused_control_chars), lit(""), *fields))


def _contains_phrase(text: Column, phrase: Column) -> Column:
    # An empty phrase matches only if there is at least one non-null value to search.
    return contains(text, lower(phrase)) & ((phrase != "") | (text != ""))
