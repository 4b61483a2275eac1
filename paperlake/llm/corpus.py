"""Readers for a corpus folder's Parquet tables: `documents`, `labels`, `benchmark` and `pages`."""

from pyspark.sql import DataFrame, SparkSession

from paperlake import files
from paperlake.settings import SPREAD_BYTES

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to avoid running in one task."""
    documents_df = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.total_size(spark, f"{corpus_dir}/documents.parquet")
    if (
        size_bytes > parallelism * SPREAD_BYTES.of(spark)
        or len(documents_df.inputFiles()) > 1
    ):
        return documents_df
    return documents_df.repartition(parallelism, "doc_id")
