"""Parser for feed pages: Atom-style XML with one entry per paper.

The transformations work on batch or streaming DataFrames of pages with a `body` column. Parsing
is all-or-nothing per page: it must be well-formed XML with a `feed` root. Elements are matched by
local name, ignoring namespace prefixes. Values are an element's text with nested tags stripped.
Internal entities are expanded; external entities are never resolved.

Pages are parsed with expat in Arrow batches. Spark's `from_xml` can't meet these requirements: it
matches names case-insensitively, keeps nested tags, and accepts or rejects the wrong documents.
"""

import sys
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paperlake.functions.evaluation import with_pushdown_barrier
from paperlake.schema import RECORD_SCHEMA
from paperlake.settings import temporarily
from paperlake.sources.capture import SCHEMAS
from paperlake.workspace import Staged

PAGE_SCHEMA = SCHEMAS["feed_pages"]

# Characters trimmed from values: spaces, tabs and line breaks.
_XML_WHITESPACE = " \t\r\n"

# Keep Arrow batches small: Python holds several copies of each batch in memory while parsing.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one page per file, using the last number in the file name as `page_no`."""
    page_no = regexp_extract("_metadata.file_name", r"(\d+)\D*\z", 1).try_cast("bigint")
    error_message = concat(lit("no page number in the name "), "_metadata.file_name")
    return spark.read.text(folder, wholetext=True).select(
        coalesce(page_no, raise_error(error_message)).alias("page_no"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def with_entries(pages_df: DataFrame) -> DataFrame:
    """Add an `entries` array column: empty if the page has no entries, null if parsing fails."""
    entries_type = DataType.fromDDL(f"array<struct<{RECORD_SCHEMA}>>")
    arrow_type = to_arrow_type(entries_type)

    @arrow_udf(entries_type)
    def parse_xml(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_entries(body.as_py() or b"") for body in bodies], arrow_type
        )

    return pages_df.withColumn(
        "entries", with_pushdown_barrier(parse_xml(col("body").cast("binary")))
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into `entries`, keeping `body` only for pages that fail to parse."""
    return with_entries(pages_df).withColumn(
        "body", when(isnull("entries"), col("body"))
    )


def stage_parsed_pages(parsed_df: DataFrame, **metrics: Column) -> Staged:
    """Materialize parsed rows, limiting Arrow batches to 1 MiB of page bodies."""
    with temporarily(parsed_df.sparkSession, _BATCH_SETTING, str(_BATCH_BYTES)):
        return Staged(parsed_df, **metrics)


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that failed to parse, with their raw bodies."""
    return parsed_df.where("entries IS NULL").drop("entries")


def explode_page_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry, with the page columns, a 1-based `pos` and the seven entry fields.

    Values are trimmed. Empty elements become '', missing elements become null, and missing lists
    become empty arrays. If a single-valued element is repeated, the first occurrence is used.
    """
    page_columns = [
        name for name in parsed_df.columns if name not in ("body", "entries")
    ]
    entries_df = parsed_df.select(
        *page_columns, posexplode("entries").alias("index", "entry")
    )
    return entries_df.select(*page_columns, (col("index") + 1).alias("pos"), "entry.*")


def _parse_entries(body: bytes) -> list[dict] | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = (
        _reject_external_entity
    )
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    feeds = _group_by_tag([builder.close()]).get("feed")
    return feeds and [
        _parse_entry(entry) for entry in _group_by_tag(feeds[0]).get("entry", [])
    ]


def _reject_external_entity(*_: object) -> None:
    raise expat.ExpatError("the page uses an entity from outside")


def _parse_entry(entry: Element) -> dict:
    children = _group_by_tag(entry)
    author_names = (
        _group_by_tag(author).get("name") for author in children.get("author", [])
    )
    terms = (_get_term([category]) for category in children.get("category", []))
    return {
        tag: _text(children.get(tag)) for tag in ("id", "title", "summary", "published")
    } | {
        "authors": [_text(name) for name in author_names if name],
        "primary_category": _get_term(children.get("primary_category")),
        "categories": [term for term in terms if term is not None],
    }


def _group_by_tag(elements: Element | list[Element]) -> dict[str, list[Element]]:
    elements_by_tag = {}
    for element in elements:
        elements_by_tag.setdefault(element.tag.rpartition(":")[2], []).append(element)
    return elements_by_tag


def _text(elements: list[Element] | None) -> str | None:
    return elements and "".join(elements[0].itertext()).strip(_XML_WHITESPACE)


def _get_term(elements: list[Element] | None) -> str | None:
    term = elements and elements[0].get("term")
    return term and term.strip(_XML_WHITESPACE)
