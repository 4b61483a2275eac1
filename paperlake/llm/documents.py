"""Helpers for building document keys and joining results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from paperlake.functions.evaluation import with_pushdown_barrier
from paperlake.operators.skew import broadcast_if_small
from paperlake.workspace import Staged

# Replaces null ids so that they match in joins and sort after all other ids.
_NULL_ID_SENTINEL = 2**63 - 1

DOCUMENT_KEY = ("id", "text_hash")
DOCUMENT_KEY_SCHEMA = "id bigint, text_hash int"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def non_null_id(column: str = "doc_id") -> Column:
    """Cast the id to bigint and replace nulls with a sentinel."""
    return coalesce(col(column).cast("bigint"), lit(_NULL_ID_SENTINEL))


def original_id(column: str = "id") -> Column:
    """Convert the sentinel set by `non_null_id` back to null."""
    return nullif(col(column), lit(_NULL_ID_SENTINEL))


def key_columns() -> dict[str, Column]:
    """Return the document join key. The hash distinguishes different texts that share an id."""
    return {"id": non_null_id(), "text_hash": F.hash(text_or_empty())}


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the key columns and text of each document."""
    return (
        documents.select("doc_id", "text")
        .withColumns(key_columns())
        .select(*DOCUMENT_KEY, "text")
    )


def join_results(documents: DataFrame, results: Staged) -> DataFrame:
    """Left join documents to a narrow results table on the document key.

    The original columns are nested in a `document` struct to avoid name collisions.
    """
    results_df = broadcast_if_small(results.rows, results.row_count)
    return nest_document(documents, key_columns()).join(
        results_df, list(DOCUMENT_KEY), "left"
    )


def nest_document(documents: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Nest each row in a `document` struct and add the given top-level columns."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return documents.select(F.struct("*").alias("document"), *aliased)


def unnest_document(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `document` struct and add `results`, overwriting columns of the same name."""
    document = col("document")
    for name, column in results.items():
        document = document.withField(f"`{name}`", column)
    return rows.select(document.alias("document")).select("document.*")


def with_struct_fields(documents: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add fields of an expensive struct as columns. Filtering on them does not recompute it."""
    nested = nest_document(documents, {"found": with_pushdown_barrier(struct)})
    return unnest_document(nested, **{name: col("found")[name] for name in names})
