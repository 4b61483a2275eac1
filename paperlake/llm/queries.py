"""Queries that run the operators on a corpus's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from paperlake.files import TempFolder
from paperlake.llm import warc
from paperlake.llm.archive import Archive
from paperlake.llm.chunking import remove_repeated_chunks
from paperlake.llm.corpus import read_documents, read_table
from paperlake.llm.decontamination import flag_contaminated
from paperlake.llm.language import identify_language, train_dictionaries
from paperlake.llm.mixing import Mix, assign_round_robin_weights, plan_mix
from paperlake.llm.near_duplicates import cluster_near_duplicates
from paperlake.llm.quality import score_quality, train_quality_model
from paperlake.llm.repeats import remove_repeats
from paperlake.llm.toxicity import CUE_WORDS, score_toxicity, train_classifier_chain
from paperlake.workspace import get_shared_folder

_REMOVAL_STATS_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans")


def exact_repeat_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and return per-document stats."""
    cleaned = remove_repeats(read_documents(spark, corpus_dir), min_bytes=200)
    return cleaned.select(
        *_REMOVAL_STATS_COLUMNS, sha2("kept_bytes", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages as WARC records to a temporary folder, then read them back and index them.

    Rows with the same id, url and html are deduplicated into a single capture.
    """
    archive = Archive(
        spark, TempFolder(spark, get_shared_folder(spark), "archive").location
    )
    archive.add(
        warc.build_warc_records(
            read_table(spark, corpus_dir, "pages"), min_revisit_bytes=0
        )
    )
    return warc.build_warc_index(archive.records())


def repeated_chunk_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen chunks, and return each document's text and removal stats."""
    cleaned = remove_repeated_chunks(read_documents(spark, corpus_dir))
    return cleaned.select(*_REMOVAL_STATS_COLUMNS, "text")


def training_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, with round-robin source weights 3, 1, 2 and up to 2 epochs."""
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, (3, 1, 2)),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_documents(spark, corpus_dir)).account()


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    documents = read_documents(spark, corpus_dir)
    held_out = _in_fold(0, of=5)
    network = train_quality_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = read_documents(spark, corpus_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_language(
        documents, train_dictionaries(documents.filter(~held_out))
    )
    output_columns = ("lang_pred", "score", "margin", "rejected")
    return predictions.select("doc_id", held_out.alias("held_out"), *output_columns)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and identify the item."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    flagged = flag_contaminated(read_documents(spark, corpus_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "similarity", "item_id")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near duplicates, and flag documents that duplicate one with a lower id."""
    clustered = cluster_near_duplicates(read_documents(spark, corpus_dir))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clustered.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability for each toxicity label, and an overall `toxic` flag."""
    documents = read_documents(spark, corpus_dir)
    chain = train_classifier_chain(
        documents, read_table(spark, corpus_dir, "labels").drop("quality"), CUE_WORDS
    )
    return score_toxicity(documents, chain).select(
        "doc_id",
        (col("p_toxic") > 0.5).alias("toxic"),
        *(f"p_{label}" for label in reversed(chain)),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
