"""Merge byte spans and remove them from texts."""

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from paperlake.functions.evaluation import with_pushdown_barrier
from paperlake.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    unnest_document,
    nest_document,
)
from paperlake.llm.tasks import Columns, apply_arrow_udf

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge each document's overlapping or adjacent [`start`, `end`) ranges into sorted `spans`.

    Merged spans shorter than `min_bytes` are dropped.
    """
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.select(*DOCUMENT_KEY, "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(col("end") - col("start") >= min_bytes)
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the merged spans from each document's `text`, and add removal stats.

    `removed_spans` lists the spans as 0-based byte offsets into the original text, whose length is
    `n_bytes`. `n_spans` is their count and `n_removed` their total size in bytes. `kept_bytes`
    holds the exact remaining bytes. The new `text` is the same content, minus any partial
    characters left at span boundaries. A document without spans keeps its text, even if null.
    """
    joined = nest_document(documents, key_columns()).join(
        spans, list(DOCUMENT_KEY), "left"
    )
    text = col("document.text")
    has_spans = col("spans").isNotNull()
    original_bytes = coalesce(text, lit("")).cast("binary")
    stripped = apply_arrow_udf(
        "bytes binary, text string",
        _remainders,
        [when(has_spans, original_bytes), "spans"],
    )
    removed_spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return unnest_document(
        joined.withColumn("rest", with_pushdown_barrier(stripped)),
        text=when(has_spans, col("rest.text")).otherwise(text),
        kept_bytes=when(has_spans, col("rest.bytes")).otherwise(original_bytes),
        removed_spans=removed_spans,
        n_bytes=length(original_bytes).cast("bigint"),
        n_removed=aggregate(
            removed_spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
        n_spans=size(removed_spans).cast("bigint"),
    )


def _remainders(texts: pa.Array, spans: pa.Array) -> Columns:
    kept_bytes, kept_texts = [], []
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        offsets = [
            0,
            *chain.from_iterable(span.values() for span in text_spans or ()),
            len(text),
        ]
        parts = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    return {"bytes": kept_bytes, "text": kept_texts}
