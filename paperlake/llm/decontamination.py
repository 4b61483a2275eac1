"""Detect benchmark items in training text, including edited or paraphrased copies.

Seeds are an item's word n-grams that are unlikely to occur by chance. Passages containing a seed
are joined to that seed's items, and each candidate pair is scored with Smith-Waterman alignment.

Rarity is estimated from the corpus frequencies of an n-gram's words rather than from the n-gram's
own count, so an item that has leaked into a million documents still keeps its seeds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    percent_rank,
    product,
    xxhash64,
)

from paperlake.llm.alignment import MATCH, align_passages
from paperlake.llm.arrays import Ragged, ragged_from_lists, concat_ranges, run_starts
from paperlake.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    original_id,
    unnest_document,
    join_results,
)
from paperlake.llm.hash_filter import BloomFilter, build_bloom_filter
from paperlake.llm.tasks import Columns, apply_arrow_udf, map_pieces
from paperlake.llm.words import hash_ngrams, word_hashes
from paperlake.operators.ranking import max_row_per_key
from paperlake.operators.skew import HotKeys, lookup, with_group_aggregates
from paperlake.workspace import Staged, stage_and_clean_up

# Smoothing term added to the corpus word count, so that no word looks common in a small corpus.
_PRIOR_WORDS = 100_000
# An n-gram shared by more items than this is treated as template boilerplate.
_MAX_ITEMS_PER_SEED = 8
# This fraction of an item's n-grams, rarest first, is used as seeds even if none is rare. This
# guarantees that a copy preserving most of the n-grams is found.
_MIN_SEED_FRACTION = 0.5


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching an item. Words are case-insensitive runs of letters and digits.

    A seed has `seed_words` words and a probability of at most `max_seed_chance` of occurring by
    chance. A matching word scores 2, and a substitution, insertion or deletion scores -1.
    Similarity is the score divided by that of a verbatim copy. A match must reach `min_similarity`
    or the score of `enough_words` verbatim words. It must also score at least as much as
    `least_words` verbatim words, or as the whole item if that is shorter.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match of each benchmark item (`item_id`, `text`) in each document that has one.

    Returns `doc_id`, `item_id`, `score`, `similarity` and the zero-based span [`start_word`,
    `end_word`). Duplicate rows yield one result. Texts that are null or shorter than a seed never
    match.
    """
    leaks = stage_and_clean_up(
        documents.sparkSession, lambda: _find_best_matches(documents, benchmark, config)
    ).rows
    return leaks.select(
        original_id().alias("doc_id"), *leaks.drop(*DOCUMENT_KEY).columns
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the top match's `similarity` and `item_id`.

    Ties go to the greatest `item_id`. A clean document has 0 items, similarity 0 and a null
    `item_id`. Null or empty texts are clean, as are all texts if the benchmark is empty. Long texts
    are searched in full, ids may be null, and duplicate rows get the same result. Other columns are
    preserved unless they share a name with an output column. Empty input yields empty output.
    """

    def get_top_match_per_document() -> DataFrame:
        leaks = _find_best_matches(documents, benchmark, config).select(
            *DOCUMENT_KEY, "similarity", "item_id"
        )
        return max_row_per_key(
            leaks, DOCUMENT_KEY, ["similarity", "item_id"], n_items=count("*")
        )

    return unnest_document(
        join_results(
            documents,
            stage_and_clean_up(documents.sparkSession, get_top_match_per_document),
        ),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        similarity=coalesce("similarity", lit(0.0)),
        item_id=col("item_id"),
    )


def _find_best_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = select_keyed_texts(documents)
    tokenized = Staged(
        benchmark.select(
            "item_id",
            apply_arrow_udf("array<bigint>", _word_lists, ["text"]).alias("words"),
        )
        .withColumn("item", xxhash64("words"))
        .distinct(),
        word_count=coalesce(F.sum(F.size("words")), lit(0)),
        longest=coalesce(F.max(F.size("words")), lit(0)),
    )
    items = Staged(tokenized.rows.select("item", "words").distinct()).rows
    seeds = Staged(_select_seeds(texts, items, tokenized.metrics["word_count"], config))
    aligned = _align_candidates(
        texts, items, seeds, config.seed_words, 2 * tokenized.metrics["longest"] + 1
    )

    min_words = greatest(
        col("item_size") * config.min_similarity, lit(config.least_words)
    )
    min_score = MATCH * least(min_words, lit(config.enough_words), "item_size")
    matches = aligned.filter(col("score") >= min_score)
    best = Staged(
        max_row_per_key(matches, [*DOCUMENT_KEY, "item"], ["score", -col("start_word")])
    ).rows
    return lookup(
        best,
        tokenized.rows.drop("words"),
        ["item"],
        DOCUMENT_KEY,
        table_rows=tokenized.row_count,
    ).select(
        *DOCUMENT_KEY,
        "item_id",
        "score",
        (col("score") / (MATCH * col("item_size"))).alias("similarity"),
        "start_word",
        "end_word",
    )


def _select_seeds(
    texts: DataFrame, items: DataFrame, word_count: int, config: MatchConfig
) -> DataFrame:
    """Select the rare n-grams of each `item`, with their hash (`seed`) and offset (`item_place`)."""
    vocabulary = build_bloom_filter(
        items.select(explode("words").alias("word")), "word", word_count
    )
    partial_counts = map_pieces(
        texts.select("text"), "word bigint, uses bigint", _count_words, vocabulary
    )
    counts = Staged(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        total=F.sum("uses"),
    )
    word_probability = (coalesce("uses", lit(0)) + 1) / (
        (counts.metrics["total"] or 0) + _PRIOR_WORDS
    )

    schema = "item bigint, item_place int, seed bigint, word bigint"
    words = map_pieces(items, schema, _list_ngram_words, config.seed_words)
    ngrams = Staged(
        lookup(words, counts.rows, ["word"], ["item"], "left", counts.row_count)
        .groupBy("item", "item_place", "seed")
        .agg(product(word_probability).cast("float").alias("chance"))
    ).rows
    with_item_counts = with_group_aggregates(
        ngrams, ["seed"], ["item"], items=count_distinct("item")
    )
    is_template = col("items") > _MAX_ITEMS_PER_SEED
    rarity_window = Window.partitionBy("item").orderBy(is_template, "chance")
    is_rare = ~is_template & (col("chance") <= config.max_seed_chance)
    ranked = with_item_counts.withColumn("rank", percent_rank().over(rarity_window))
    selected = ranked.filter(is_rare | (col("rank") <= _MIN_SEED_FRACTION))
    return selected.select("seed", "item", "item_place")


def _align_candidates(
    texts: DataFrame, items: DataFrame, seeds: Staged, seed_words: int, reach: int
) -> DataFrame:
    """Align each passage with every item it shares a seed with. Other text is never shuffled."""
    array_fields = "passage array<bigint>, seeds array<bigint>, places array<int>"
    seed_filter = build_bloom_filter(seeds.rows, "seed", seeds.row_count)
    schema = f"{DOCUMENT_KEY_SCHEMA}, tile int, first_word int, {array_fields}"
    passages = Staged(
        map_pieces(texts, schema, _cut_passages, seed_filter, seed_words, reach)
    ).rows

    passage_key = [*DOCUMENT_KEY, "tile"]
    hits = passages.select(*passage_key, inline(arrays_zip("seeds", "places")))
    hits = hits.toDF(*passage_key, "seed", "place")
    diagonal = col("place") - col("item_place")
    pairs = Staged(
        lookup(hits, seeds.rows, ["seed"], passage_key, table_rows=seeds.row_count)
        .groupBy(*passage_key, "item")
        .agg(
            F.min(diagonal).alias("first_diagonal"),
            F.max(diagonal).alias("last_diagonal"),
        )
    )
    with_passages = pairs.rows.join(passages.drop("seeds", "places"), passage_key)
    candidates = HotKeys.find(pairs.rows, ["item"], pairs.row_count).join(
        with_passages, items, DOCUMENT_KEY
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, item bigint, item_size int, score int, start_word int, end_word int"
    return map_pieces(candidates.repartition(*passage_key), schema, _align_pairs)


def _word_lists(texts: pa.Array) -> pa.Array:
    return word_hashes(texts).to_arrow()


def _count_words(texts: pa.RecordBatch, vocabulary: BloomFilter) -> Columns:
    """Count each word that passes the vocabulary filter, and total all others under hash 0."""
    words = word_hashes(texts["text"]).values
    vocab_words, counts = np.unique(
        words[vocabulary.passing(words)], return_counts=True
    )
    oov_count = len(words) - counts.sum()
    return {
        "word": np.append(vocab_words, np.uint64(0)),
        "uses": np.append(counts, oov_count),
    }


def _list_ngram_words(items: pa.RecordBatch, size: int) -> Columns:
    words = ragged_from_lists(items["words"])
    ngrams = hash_ngrams(Ragged(words.values.view(np.uint64), words.bounds), size)
    starts = concat_ranges(words.bounds[:-1], ngrams.sizes)
    return {
        "item": items["item"].take(ngrams.rows().repeat(size)),
        "item_place": concat_ranges(0, ngrams.sizes).repeat(size),
        "seed": ngrams.values.repeat(size),
        "word": words.values[np.add.outer(starts, np.arange(size)).ravel()],
    }


def _cut_passages(
    texts: pa.RecordBatch, seeds: BloomFilter, size: int, reach: int
) -> Columns:
    """Extract each tile of `reach` words in which a seed starts, along with both adjacent tiles."""
    words = word_hashes(texts["text"])
    ngrams = hash_ngrams(words, size)
    hits = seeds.passing(ngrams.values)
    hit_rows = ngrams.row_of(hits)
    positions = hits - ngrams.bounds[hit_rows]
    first_hits = run_starts(hit_rows, positions // reach)
    rows = hit_rows[first_hits]
    tiles = positions[first_hits] // reach
    hit_offsets = np.append(first_hits, len(hits))
    starts = np.maximum(tiles - 1, 0) * reach
    sizes = np.minimum((tiles + 2) * reach, words.sizes[rows]) - starts
    return {name: texts[name].take(rows) for name in DOCUMENT_KEY} | {
        "tile": tiles,
        "first_word": starts,
        "passage": words.parts(rows, starts, sizes).to_arrow(),
        "seeds": Ragged(ngrams.values[hits], hit_offsets).to_arrow(),
        "places": Ragged(positions, hit_offsets).to_arrow(),
    }


def _align_pairs(pairs: pa.RecordBatch) -> Columns:
    """Align each item with the passage span its seeds imply, padded by one item length per side."""
    passages = ragged_from_lists(pairs["passage"])
    items = ragged_from_lists(pairs["words"])
    passage_offsets, first_diagonals, last_diagonals = (
        pairs[name].to_numpy()
        for name in ("first_word", "first_diagonal", "last_diagonal")
    )
    starts = np.maximum(first_diagonals - items.sizes - passage_offsets, 0)
    sizes = (
        np.minimum(last_diagonals + 2 * items.sizes - passage_offsets, passages.sizes)
        - starts
    )
    alignments = align_passages(
        passages.parts(np.arange(len(pairs)), starts, sizes), items
    )
    return {name: pairs[name] for name in (*DOCUMENT_KEY, "item")} | {
        "item_size": items.sizes,
        "score": alignments.score,
        "start_word": passage_offsets + starts + alignments.start,
        "end_word": passage_offsets + starts + alignments.end,
    }
