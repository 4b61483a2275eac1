"""Related papers: approximate nearest neighbours by cosine similarity of TF-IDF vectors.

Comparing all papers that share a word is quadratic, so this uses the multi-pass sorted
neighbourhood method (Hernandez and Stolfo, 1995). Weighted MinHash samples blocking keys from all
of a paper's words, rows are sorted by key, and each block of consecutive rows is compared pairwise
with one matrix product. A pass is linear in the number of papers, even if a third of them are
duplicates, and every similarity it returns is exact.

The number of passes is adaptive. One scan finds the exact neighbours of an audit sample. Passes
with more blocking keys are added until a lower confidence bound shows that the target fraction of
the exact top similarities is reached. Any two papers that share a word are eventually compared.

A pass shuffles each paper once per blocking key. Except for small inputs, vectors are therefore
packed as word indices of a few bytes each, and tasks recompute the weights. Matches weaker than a
paper's current top matches are filtered out before the next shuffle.
"""

import json
import math
from dataclasses import dataclass
from itertools import count
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    log,
    lpad,
    repeat,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from paperlake.functions.text import words
from paperlake.operators.chunks import map_chunks
from paperlake.operators.ordered import with_row_number
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.sizing import repartition_for_row_count
from paperlake.operators.skew import HotKeys, broadcast_if_small
from paperlake.settings import HOT_KEY_ROWS
from paperlake.workspace import Staged

_INITIAL_SAMPLE_SIZE = 4
_AUDIT_CHUNK_SIZE = 1_024
# Z-score for a one-sided 95% confidence bound.
_CONFIDENCE_Z_SCORE = 1.645
_FLOAT_TOLERANCE = 1e-9
_MATCH_SCHEMA = "paper_id string, related_id string, similarity double"


def find_related_papers(
    papers: DataFrame,
    size: int = 5,
    quality: float = 0.85,
    stretch: int = 256,
    audit_size: int = 200,
) -> DataFrame:
    """Return up to `size` related papers per paper, ranked by descending similarity.

    Args:
        papers: Rows with `paper_id`, `title` and `summary`.
        size: Maximum number of related papers per paper.
        quality: Minimum fraction of the exact top similarities to reach, with 95% confidence.
        stretch: Number of sorted rows per block. Larger blocks mean fewer, costlier passes.
        audit_size: Number of papers compared with all others to estimate the quality reached.
    """
    if not 0 <= quality < 1:
        raise ValueError("the quality of an approximate search must lie in [0, 1)")
    vectors, encoding = _build_tfidf_vectors(papers)
    pass_counter = count()

    def run_next_pass(thresholds: DataFrame | None = None) -> DataFrame:
        if encoding:
            return _match_within_packed_blocks(
                vectors, next(pass_counter), size, stretch, encoding, thresholds
            )
        return _match_within_blocks(vectors, next(pass_counter), size, stretch)

    with vectors:
        audit = _Audit.of(vectors, size, audit_size)
        top_matches = Staged(
            _merge_top_matches(run_next_pass(), size), found=audit.found()
        )
        while not audit.confirms(top_matches.metrics["found"], quality):
            with top_matches as previous:
                kth_matches = previous.rows.filter(col("rank_no") == size)
                new_matches = run_next_pass(
                    kth_matches.selectExpr("paper_id", "similarity AS floor")
                )
                matches = previous.rows.drop("rank_no").unionByName(new_matches)
                top_matches = Staged(
                    _merge_top_matches(matches, size), found=audit.found()
                )
    return top_matches.rows.select("paper_id", "rank_no", "related_id", "similarity")


@dataclass(frozen=True)
class _Audit:
    """Ground truth: the sum of the exact top similarities per paper sampled from `population`."""

    attainable: dict[str, float]
    population: int

    @classmethod
    def of(cls, vectors: Staged, size: int, audit_size: int) -> "_Audit":
        sample = vectors.rows.orderBy(xxhash64("paper_id")).limit(audit_size).toArrow()
        matches = map_chunks(
            vectors.rows,
            _AUDIT_CHUNK_SIZE,
            _MATCH_SCHEMA,
            _find_top_matches,
            sample,
            size,
        )
        similarity_sums = (
            _rank_matches(matches, size).groupBy("paper_id").sum("similarity")
        )
        return cls(dict(similarity_sums.collect()), vectors.row_count)

    def found(self) -> Column:
        """Return an aggregate expression that collects the sampled papers' matches as JSON."""
        is_sampled = col("paper_id").isin(*self.attainable)
        return to_json(collect_list(when(is_sampled, struct("paper_id", "similarity"))))

    def confirms(self, found: str, quality: float) -> bool:
        """Check that the mean margin over the quality target has a lower confidence bound >= 0."""
        margins = {
            paper_id: -quality * exact_sum
            for paper_id, exact_sum in self.attainable.items()
        }
        if not margins:
            return True
        for match in json.loads(found):
            margins[match["paper_id"]] += match["similarity"]
        std_error = pstdev(margins.values()) * math.sqrt(
            1 / len(margins) - 1 / self.population
        )
        return (
            fmean(margins.values()) - _CONFIDENCE_Z_SCORE * std_error
            >= -_FLOAT_TOLERANCE
        )


@dataclass(frozen=True)
class _VectorEncoding:
    """Binary vector encoding that stores a `width`-byte word index for each word occurrence.

    Words are indexed in IDF order: the range starting at `starts[i]` has IDF `rarities[i]`. The
    number of ranges is less than the square root of twice the total word count of all papers.
    """

    width: int
    starts: np.ndarray
    rarities: np.ndarray

    def pack(self, word_index: Column, uses: Column) -> Column:
        """Return an aggregate expression that encodes a paper's words, skipping null indices."""
        hex_digits = repeat(
            lpad(F.hex(word_index), 2 * self.width, "0"), uses.cast("int")
        )
        return unhex(concat_ws("", collect_list(hex_digits)))

    def unpack(self, papers: pa.Table) -> pa.Table:
        """Decode the `packed` column and append the `words` and `weights` columns."""
        data = np.frombuffer(b"".join(papers["packed"].to_pylist()), np.uint8)
        tokens = data.reshape(-1, self.width) @ 256 ** np.arange(self.width)[::-1]
        lengths = pc.binary_length(papers["packed"]).to_numpy() // self.width
        stride = 256**self.width
        row_starts = np.arange(len(papers) + 1) * stride
        entries, term_freqs = np.unique(
            np.repeat(row_starts[:-1], lengths) + tokens, return_counts=True
        )
        offsets = np.searchsorted(entries, row_starts).astype(np.int32)
        word_indices = entries % stride
        weights = (
            term_freqs
            * self.rarities[np.searchsorted(self.starts, word_indices, "right") - 1]
        )
        papers = papers.append_column(
            "words", pa.ListArray.from_arrays(offsets, word_indices)
        )
        return papers.append_column(
            "weights", pa.ListArray.from_arrays(offsets, weights)
        )


def _build_tfidf_vectors(papers: DataFrame) -> tuple[Staged, _VectorEncoding | None]:
    """Build each paper's hashed `words` and their TF-IDF `weights`, in descending weight order.

    Words unique to one paper count towards the L2 norm (`length`) and are then dropped. Vectors
    also get a `packed` column, unless there are too few papers to justify indexing the vocabulary.
    """
    term_freqs = (
        papers.select("paper_id", "title", "summary")
        .repartition("paper_id")
        .select("paper_id", explode(words("title", "summary")).alias("text"))
        .groupBy("paper_id", xxhash64("text").alias("word"))
        .agg(F.count("*").alias("uses"))
    )
    paper_count = papers.count()
    weight = col("weight")
    is_shared = col("_size") > 1
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("_size"))
    vocabulary = Staged(doc_freqs.withColumn("rarity", log(paper_count / col("_size"))))
    aggregates = {
        "entries": sort_array(
            collect_list(when(is_shared, struct(weight, "word"))), False
        ),
        "length": sqrt(F.sum(weight * weight)),
    }
    encoding = None
    if paper_count >= HOT_KEY_ROWS.of(papers.sparkSession):
        vocabulary = _index_vocabulary_by_idf(vocabulary)
        encoding = _build_vector_encoding(vocabulary)
        aggregates["packed"] = encoding.pack(
            when(is_shared, col("word_no")), col("uses")
        )
    vectors = (
        HotKeys.among(vocabulary.rows, ["word"], paper_count)
        .join(
            term_freqs,
            broadcast_if_small(vocabulary.rows, vocabulary.row_count),
            ["paper_id"],
        )
        .withColumn("weight", col("uses") * col("rarity"))
        .filter(weight > 0)
        .groupBy("paper_id")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .filter(array_size("entries") > 0)
        .selectExpr(
            "* EXCEPT (entries)", "entries.word AS words", "entries.weight AS weights"
        )
    )
    return Staged(vectors, entries=coalesce(F.sum(F.size("words")), lit(0))), encoding


def _index_vocabulary_by_idf(vocabulary: Staged) -> Staged:
    with vocabulary:
        single_group = vocabulary.rows.withColumn("all", lit(0))
        order_by = ["rarity", "word"]
        return Staged(
            with_row_number(
                single_group, ["all"], order_by, "word_no", vocabulary.row_count
            )
        )


def _build_vector_encoding(vocabulary: Staged) -> _VectorEncoding:
    idf_ranges = vocabulary.rows.groupBy("rarity").agg(F.min("word_no").alias("start"))
    table = idf_ranges.toArrow().sort_by("start")
    width = max(1, math.ceil(vocabulary.row_count.bit_length() / 8))
    return _VectorEncoding(width, table["start"].to_numpy(), table["rarity"].to_numpy())


def _match_within_blocks(
    vectors: Staged, pass_no: int, size: int, stretch: int
) -> DataFrame:
    """Match papers within blocks. Each pass doubles the blocking keys and uses a new sort order."""
    key = explode(_sample_blocking_keys(pass_no)).alias("key")
    keyed = vectors.rows.select("paper_id", "words", "weights", "length", key)
    partitioned = keyed.withColumn("place", _block_sort_key(pass_no)).repartition("key")
    sorted_df = partitioned.sortWithinPartitions("key", "place")
    return map_chunks(sorted_df, stretch, _MATCH_SCHEMA, _match_block, size)


def _match_within_packed_blocks(
    vectors: Staged,
    pass_no: int,
    size: int,
    stretch: int,
    encoding: _VectorEncoding,
    thresholds: DataFrame | None,
) -> DataFrame:
    """Match packed vectors within blocks, dropping matches below a paper's threshold (`floor`)."""
    with_keys = vectors.rows.select(
        "paper_id", "packed", "length", _sample_blocking_keys(pass_no).alias("keys")
    )
    # The arrays are never empty, but with a plain explode the optimizer would resample in a filter.
    key = explode_outer("keys").alias("key")
    hot_keys = HotKeys.find(with_keys.select(key), ["key"], vectors.row_count)
    if thresholds is not None:
        with_keys = with_keys.join(thresholds, "paper_id", "left").fillna(
            {"floor": 0.0}
        )
    keyed = with_keys.select("*", key).withColumn("place", _block_sort_key(pass_no))
    keyed = (
        hot_keys.salted(keyed, ["place"])
        if hot_keys
        else keyed.withColumn("_salt", lit(0))
    )
    max_rows = min(
        vectors.row_count * _INITIAL_SAMPLE_SIZE * 2**pass_no,
        vectors.metrics["entries"],
    )
    partitioned = repartition_for_row_count(
        keyed.drop("keys", "place"), max_rows, "key", "_salt"
    ).drop("_salt")
    sorted_df = partitioned.sortWithinPartitions("key", _block_sort_key(pass_no))
    return map_chunks(
        sorted_df, stretch, _MATCH_SCHEMA, _match_packed_block, size, encoding
    )


def _sample_blocking_keys(pass_no: int) -> Column:
    """Sample the words that serve as a paper's blocking keys in this pass, by weighted MinHash.

    Each word hashes to an exponential random value that is the same for all papers, which is then
    divided by the word's squared weight in the paper. The words with the lowest values are chosen.
    """

    def weighted_hash(word: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(lit(pass_no), word), 12) + 1) / float(
            2**52
        )
        return struct(
            (-log(uniform) / (weight * weight)).alias("time"), word.alias("word")
        )

    ranked_words = sort_array(zip_with("words", "weights", weighted_hash))["word"]
    sample_size = least(lit(_INITIAL_SAMPLE_SIZE * 2.0**pass_no), F.size("words"))
    return F.slice(ranked_words, 1, sample_size.cast("int"))


def _block_sort_key(pass_no: int) -> Column:
    return xxhash64(lit(pass_no), "key", "paper_id")


def _merge_top_matches(matches: DataFrame, size: int) -> DataFrame:
    pairs = matches.repartition("paper_id").groupBy("paper_id", "related_id")
    return _rank_matches(pairs.agg(F.max("similarity").alias("similarity")), size)


def _rank_matches(matches: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(
        matches, ["paper_id"], [desc("similarity"), "related_id"], size
    )


def _match_block(stretch: pa.Table, size: int) -> pa.Table:
    """Return the top matches in a block, deduplicating papers that appear under several keys."""
    _, first_indices = np.unique(stretch["paper_id"], return_index=True)
    papers = stretch.take(first_indices)
    vocabulary, doc_freqs = np.unique(
        pc.list_flatten(papers["words"]), return_counts=True
    )
    matrix = _to_normalized_matrix(papers, vocabulary[doc_freqs > 1])
    return _select_top_cosines(papers, papers, matrix @ matrix.T, size)


def _match_packed_block(
    stretch: pa.Table, size: int, encoding: _VectorEncoding
) -> pa.Table:
    matches = _match_block(encoding.unpack(stretch), size)
    if "floor" not in stretch.column_names:
        return matches
    thresholds = stretch["floor"].take(
        pc.index_in(matches["paper_id"], stretch["paper_id"])
    )
    return matches.filter(pc.greater_equal(matches["similarity"], thresholds))


def _find_top_matches(others: pa.Table, papers: pa.Table, size: int) -> pa.Table:
    """Return the top matches in `others` for each row of `papers`."""
    vocabulary = np.intersect1d(
        pc.list_flatten(papers["words"]), pc.list_flatten(others["words"])
    )
    cosines = (
        _to_normalized_matrix(papers, vocabulary)
        @ _to_normalized_matrix(others, vocabulary).T
    )
    return _select_top_cosines(papers, others, cosines, size)


def _to_normalized_matrix(papers: pa.Table, vocabulary: np.ndarray) -> np.ndarray:
    """Build a dense paper-by-word matrix, with each row divided by its full vector's L2 norm."""
    row_indices = np.repeat(
        np.arange(len(papers)), pc.list_value_length(papers["words"])
    )
    col_indices = pc.index_in(pc.list_flatten(papers["words"]), pa.array(vocabulary))
    # Out-of-vocabulary words go to an extra column, which is then dropped.
    matrix = np.zeros((len(papers), len(vocabulary) + 1))
    matrix[row_indices, col_indices.fill_null(-1).to_numpy()] = pc.list_flatten(
        papers["weights"]
    ).to_numpy()
    return matrix[:, :-1] / papers["length"].to_numpy()[:, np.newaxis]


def _select_top_cosines(
    papers: pa.Table, others: pa.Table, cosines: np.ndarray, size: int
) -> pa.Table:
    # Take one extra candidate, since a paper may match itself.
    top_k = min(size + 1, len(others))
    col_indices = np.argpartition(-cosines, top_k - 1)[:, :top_k].ravel()
    row_indices = np.repeat(np.arange(len(papers)), top_k)
    matches = {
        "paper_id": papers["paper_id"].take(row_indices),
        "related_id": others["paper_id"].take(col_indices),
        "similarity": pa.array(np.minimum(cosines[row_indices, col_indices], 1.0)),
    }
    is_not_self = pc.not_equal(matches["paper_id"], matches["related_id"])
    return pa.table(matches).filter(
        pc.and_(is_not_self, pc.greater(matches["similarity"], 0.0))
    )
