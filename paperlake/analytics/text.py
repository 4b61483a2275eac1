"""Full-text search and trend analysis over titles and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    struct,
    transform,
    when,
)

from paperlake.functions.records import filter_dated_records
from paperlake.functions.text import string_array_literal, words
from paperlake.functions.times import quarter_start, year_month
from paperlake.operators.phrases import (
    SEARCHED_FIELDS,
    explode_by_phrase,
    match_phrases,
    field_mentions_phrase,
)
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import broadcast_if_small
from paperlake.workspace import Staged

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def find_phrase_mentions(papers: DataFrame, phrases: list[str]) -> DataFrame:
    """Return one row per phrase and matching paper, with a match flag for each searched field."""
    match_flags = (
        field_mentions_phrase(field, phrases).alias(f"in_{field}")
        for field in SEARCHED_FIELDS
    )
    return explode_by_phrase(papers, phrases).select("phrase", "paper_id", *match_flags)


def compute_mention_shares(papers: DataFrame, phrases: list[str]) -> DataFrame:
    """Compute the share of each month's papers that mention each phrase."""
    return (
        match_phrases(
            filter_dated_records(papers).withColumn(
                "year_month", year_month("published_ts")
            ),
            phrases,
        )
        .groupBy("phrase", "year_month")
        .agg(
            F.count("*").alias("paper_count"),
            count_if("is_mentioned").alias("mention_count"),
        )
        .withColumn("mention_share", col("mention_count") / col("paper_count"))
    )


def find_trending_words(papers: DataFrame, n: int = 20) -> DataFrame:
    """Return each quarter's top `n` title words by quarter-over-quarter gain in share of papers."""
    titles = filter_dated_records(papers).select(
        quarter_start("published_ts").alias("quarter_start"), "title"
    )
    quarter_totals = _count_with_previous_quarter(titles).toDF(
        "quarter_start", "papers", "previous_papers"
    )
    word_counts = _count_with_previous_quarter(
        titles.withColumn("word", explode(array_distinct(words("title")))), "word"
    )
    # Gains within a quarter share a denominator, so ranking by numerator avoids rounding error.
    current, previous = (
        col(name).cast("decimal(18)") for name in ("paper_count", "previous_count")
    )
    numerator = current * col("previous_papers") - previous * col("papers")
    # Safe to broadcast: the supported date range has fewer than 40,000 quarters.
    gains = word_counts.join(broadcast(quarter_totals), "quarter_start").withColumn(
        "numerator", numerator
    )
    top_words = top_n_per_group(
        gains.filter("numerator > 0"), ["quarter_start"], [desc("numerator"), "word"], n
    )
    share_gain = (
        col("numerator").cast("double") / col("papers") / col("previous_papers")
    )
    return top_words.withColumn("share_gain", share_gain).select(
        "quarter_start",
        "rank_no",
        "word",
        "paper_count",
        "previous_count",
        "share_gain",
    )


def rank_papers(papers: DataFrame, phrases: list[str], n: int = 20) -> DataFrame:
    """Return the top `n` papers for each phrase by BM25 score over title and summary.

    The text is scanned once. Only each paper's length and query term frequencies are kept, so
    downstream shuffles and joins operate on narrow rows.
    """
    phrase_array = string_array_literal(phrases)
    query_terms = array_distinct(words(phrase_array))
    term_freqs = transform(
        array_intersect("words", query_terms),
        lambda word: struct(
            word.alias("word"),
            (array_size("words") - array_size(array_remove("words", word))).alias(
                "uses"
            ),
        ),
    )
    doc_stats = Staged(
        papers.select("paper_id", words("title", "summary").alias("words")).select(
            "paper_id", array_size("words").alias("length"), term_freqs.alias("hits")
        ),
        total_length=coalesce(F.sum("length"), lit(0)),
    )
    postings = doc_stats.rows.select("paper_id", "length", inline("hits"))

    phrase_terms = (
        papers.sparkSession.tvf.explode(phrase_array)
        .toDF("phrase")
        .withColumn("word", explode(array_distinct(words("phrase"))))
        .join(postings.groupBy("word").agg(F.count("*").alias("papers")), "word")
    )
    idf = log(1 + (doc_stats.row_count - col("papers") + 0.5) / (col("papers") + 0.5))
    avg_doc_length = doc_stats.metrics["total_length"] / max(doc_stats.row_count, 1)
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * col("length") / avg_doc_length)
    term_score = idf * (_BM25_K1 + 1) * col("uses") / (col("uses") + length_norm)
    scores = (
        postings.join(
            broadcast_if_small(phrase_terms, most_rows=sum(map(len, phrases))), "word"
        )
        .groupBy("phrase", "paper_id")
        .agg(F.sum(term_score).alias("score"))
    )
    top_papers = top_n_per_group(
        scores, ["phrase"], [F.round("score", 9).desc(), "paper_id"], n
    )
    return top_papers.select("phrase", "rank_no", "paper_id", "score")


def _count_with_previous_quarter(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows by quarter and `keys`, alongside the previous quarter's count."""
    month_offset = col("shift")
    count = col("count")
    return (
        df.groupBy("quarter_start", *keys)
        .count()
        .withColumn("shift", explode(lit([0, 3])))
        .groupBy(
            add_months("quarter_start", month_offset).alias("quarter_start"), *keys
        )
        .agg(
            F.sum(when(month_offset == 0, count).otherwise(0)).alias("paper_count"),
            F.sum(when(month_offset > 0, count).otherwise(0)).alias("previous_count"),
        )
    )
