"""Derive paper IDs, versions, timestamps, authors and validation errors from record fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring_index,
    when,
)

from paperlake.functions.text import distinct_non_blank, has_elements, has_text
from paperlake.functions.times import parse_feed_timestamp
from paperlake.schema import LIST_FIELDS, REQUIRED_FIELDS

# Rejection reasons for quarantined records. The first is a prefix, followed by the field names.
REASON_MISSING_FIELDS = "missing_fields:"
REASON_INVALID_DATE = "invalid_published_date"
REASON_DUPLICATE = "duplicate_in_batch"

_MAX_VERSION = 2**63 - 1


def paper_id() -> Column:
    """Extract the part of `id` after the first '/abs/', without the version; '' if no '/abs/'."""
    return regexp_replace(regexp_extract("id", r"(?s)/abs/(.*)", 1), r"v\d+\z", "")


def has_paper_id() -> Column:
    """Return whether `id` yields a `paper_id` that is neither null nor empty."""
    is_match = regexp_like("id", lit(r"(?s)\A(?>.*?/abs/)(?!(?:v\d+)?\z)"))
    return coalesce(is_match, lit(False))


def version_no() -> Column:
    """Extract the number after the final 'v' in `id`; 0 if the version or paper ID is missing."""
    digits = concat(lit("0"), regexp_extract("id", r"(?s)/abs/.+v(\d+)\z", 1))
    version = coalesce(digits, lit("0")).try_cast("bigint")
    return coalesce(version, lit(_MAX_VERSION))


def published_ts() -> Column:
    """Parse `published` as a timestamp; null if it is missing or invalid."""
    return parse_feed_timestamp("published")


def byline() -> Column:
    """Return the distinct non-blank author names, unnormalized and in their original order."""
    return distinct_non_blank("authors")


def listed_categories() -> Column:
    """Return the distinct non-blank primary and secondary categories, unnormalized."""
    categories = coalesce("categories", array())
    return distinct_non_blank(concat(array("primary_category"), categories))


def extract_subject(category: Column | str) -> Column:
    """Extract a category's top-level subject, which is the text before the first '.'."""
    return substring_index(category, ".", 1)


def is_field_populated(field: str) -> Column:
    """Return whether the given record field is non-blank; never null."""
    return has_elements(field) if field in LIST_FIELDS else has_text(field)


def missing_fields() -> Column:
    """Return the comma-separated names of blank required fields; '' if there are none."""
    return concat_ws(
        ",", *(when(~is_field_populated(name), name) for name in REQUIRED_FIELDS)
    )


def first_validation_error() -> Column:
    """Return the rejection reason for the first failed row-level check; null if all pass."""
    missing = missing_fields()
    reason = when(missing != "", concat(lit(REASON_MISSING_FIELDS), missing))
    return reason.when(published_ts().isNull(), REASON_INVALID_DATE)


def with_paper_key(records: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Add `paper_id` and `version_no`, dropping records with no paper ID unless `keep_keyless`."""
    key_columns = {"paper_id": paper_id(), "version_no": version_no()}
    return (records if keep_keyless else records.filter(has_paper_id())).withColumns(
        key_columns
    )


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Add `published_ts` and drop records where it is null."""
    return records.withColumn("published_ts", published_ts()).filter(
        "published_ts IS NOT NULL"
    )


def explode_authors(papers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per paper and `author`, with `team_size`, zero-based `place` and `columns`."""
    with_authors = papers.select("paper_id", *columns, byline().alias("byline"))
    with_team_size = with_authors.withColumn("team_size", array_size("byline"))
    # A non-outer explode would make the optimizer recompute the byline in an inferred filter.
    exploded = with_team_size.select(
        "*", posexplode_outer("byline").alias("place", "author")
    )
    return exploded.filter("author IS NOT NULL").drop("byline")
