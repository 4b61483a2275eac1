"""Build a training mix from a raw corpus: language ID, deduplication, decontamination, mixing.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last return exactly the `documents` schema, so extra columns are dropped. IDs, sources and
languages may be null, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from paperlake import build_session
from paperlake.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_table
from paperlake.llm.decontamination import flag_contaminated
from paperlake.llm.language import identify_language, train_dictionaries
from paperlake.llm.near_duplicates import drop_near_duplicates
from paperlake.llm.queries import training_mix
from paperlake.llm.repeats import remove_repeats
from paperlake.workspace import stage_and_clean_up, stage_scope


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, such as null, empty or letterless text.

    The model is trained on documents that have a `lang`, so all documents are dropped if none is
    labeled. A null `lang` is filled with the predicted language.
    """
    predictions = identify_language(docs, train_dictionaries(docs))
    accepted_df = predictions.filter(~col("rejected"))
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest ID of each."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents left blank as a result.

    `n_chars` is recomputed for modified text. Unmodified documents are kept as is, even if blank.
    """
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), min_bytes=200)
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    flagged_df = flag_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document sample in training order, with `epoch` and `position`.

    Texts with no words are never sampled, and duplicate rows count as separate documents.
    """
    return training_mix(docs.select(*DOCUMENT_COLUMNS)).stream().orderBy("position")


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to storage."""
    docs = read_documents(spark, corpus_dir)
    previous = None
    for _, stage in STAGES:
        staged = stage_and_clean_up(spark, partial(stage, spark, docs, corpus_dir))
        if previous:
            previous.release()
        docs, previous = staged.rows, staged
    return docs


@stage_scope()
def main(argv: list[str] | None = None) -> None:
    """Write the training mix for a corpus to a new Parquet directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder with the tables documents and benchmark")
    parser.add_argument("output")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
