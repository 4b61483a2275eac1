"""Exact similarity graph over the word shingles of texts, and its connected components.

A shingle that occurs `n` times in a text has weight `1 + ln(n)`. Two texts share an edge if the
weighted Jaccard similarity of their shingles is at least the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from paperlake.llm.arrays import Ragged, count_at_first_occurrence
from paperlake.llm.darts import WeightedSets, weighted_jaccard
from paperlake.llm.tasks import Columns, map_pieces
from paperlake.llm.words import is_visible, hash_ngrams, word_hashes
from paperlake.operators.components import connected_components
from paperlake.operators.ranking import max_row_per_key
from paperlake.operators.skew import (
    HotKeys,
    broadcast_if_small,
    lookup,
    with_group_aggregates,
)
from paperlake.settings import BROADCAST_ROWS
from paperlake.workspace import Staged

# Tolerance for rounding error in weight sums, so a similarity exactly at the threshold still counts.
_EPSILON = 1e-9

# Pivots per shingle: the initial count, the growth factor per iteration, and the cap.
_FIRST_PIVOTS = 4
_PIVOT_GROWTH = 8
_MOST_PIVOTS = 2_048
_MIN_PAIRS_PER_TASK = 500


def compute_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Return the weighted shingles of each text. A text with too few words yields one shingle."""
    shingles = hash_ngrams(
        word_hashes(texts, is_visible), shingle_words, at_least_one=True
    )
    counts = count_at_first_occurrence(shingles.values, shingles.rows())
    first_indices = np.flatnonzero(counts)
    distinct = Ragged(
        shingles.values[first_indices], first_indices.searchsorted(shingles.bounds)
    )
    return WeightedSets(distinct, 1 + np.log(counts[first_indices]))


class SimilarityGraph:
    """An incrementally built graph of similar texts, each with a bigint `node` and a `text`."""

    def __init__(
        self, texts: DataFrame, pairs: DataFrame, shingle_words: int, threshold: float
    ):
        """Initialize the edges from the node pairs (`left`, `right`) that meet the threshold."""
        self._texts = texts
        self._shingle_words = shingle_words
        self._threshold = threshold - _EPSILON
        self._links = [self._linked(pairs)]
        self.components = self._connect()

    def with_component(self, df: DataFrame) -> DataFrame:
        """Add the `component` of each row's `node`. An isolated node is its own component."""
        components = self.components
        joined = lookup(
            df, components.rows, ["node"], df.columns, "left", components.row_count
        )
        return joined.withColumn("component", coalesce("component", "node"))

    def complete(self, nodes: DataFrame) -> None:
        """Find any remaining edges that would merge components among the given nodes.

        Uses prefix filtering (Xiao et al., 2008): similar texts must share one of their rarest
        shingles, which prunes pairs that only share boilerplate. For each such shingle, a few pivots
        are compared with the texts of other components and then removed, until one component is
        left. Pivots are the texts likeliest to have many edges, plus texts outside the shingle's
        largest component, which keep it unresolved.
        """
        pending = self._still_open(self._rare_shingles(nodes))
        pivot_count = _FIRST_PIVOTS
        while pending.row_count:
            pivots = Staged(_select_pivots(pending.compact, pivot_count))
            self._add(_pair_with_pivots(pending.compact, pivots))
            used_pivots = broadcast_if_small(pivots.rows, pivots.row_count)
            remaining = pending.compact.join(
                used_pivots, ["shingle", "node"], "left_anti"
            )
            pending = self._still_open(
                remaining.select("shingle", "node", "total", "reach")
            )
            pivot_count = min(pivot_count * _PIVOT_GROWTH, _MOST_PIVOTS)

    def _add(self, pairs: DataFrame) -> None:
        self._links.append(self._linked(pairs))
        if self._links[-1].row_count:
            self.components = self._connect()

    def _connect(self) -> Staged:
        edges = Staged.union(self._links).hint("rebalance", "left")
        return Staged(
            connected_components(edges, sum(batch.row_count for batch in self._links))
        )

    def _linked(self, candidates: DataFrame) -> Staged:
        """Return the pairs that meet the threshold. Small inputs prefilter texts and use few tasks."""
        pairs = Staged(candidates.distinct())
        joined = pairs.rows
        is_small = pairs.row_count <= BROADCAST_ROWS.of(candidates.sparkSession)
        for side, other_side in (("right", "left"), ("left", "right")):
            texts = self._texts.select(
                col("node").alias(side), col("text").alias(f"{side}_text")
            )
            if is_small:
                texts = texts.join(broadcast(pairs.rows), side, "left_semi")
            joined = HotKeys.find(pairs.rows, [side], pairs.row_count).join(
                joined, texts, [other_side]
            )
        if is_small:
            joined = joined.coalesce(pairs.row_count // _MIN_PAIRS_PER_TASK + 1)
        schema = "left bigint, right bigint"
        return Staged(
            map_pieces(
                joined, schema, _keep_similar, self._shingle_words, self._threshold
            )
        )

    def _rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Return each `shingle` that could be the rarest one a `node` shares with a similar text.

        The overlap is then at most the weight of this and all more frequent shingles, which gives
        `reach`, an upper bound on the other text's `total` weight.
        """
        schema = "node bigint, shingle bigint, weight double, total double"
        texts = self._texts.join(nodes, "node", "left_semi")
        shingles = map_pieces(texts, schema, _list_shingles, self._shingle_words)
        frequency_window = Window.partitionBy("node").orderBy(desc("users"), "shingle")
        max_other_total = col("overlap") * (1 + 1 / self._threshold) - col("total")
        return (
            with_group_aggregates(
                shingles, ["shingle"], ["node"], least_size=2, users=count("*")
            )
            .filter("users IS NOT NULL")
            .withColumn("overlap", F.sum("weight").over(frequency_window))
            .filter(col("overlap") >= self._threshold * col("total"))
            .select("shingle", "node", "total", max_other_total.alias("reach"))
        )

    def _still_open(self, rare_shingles: DataFrame) -> Staged:
        """Return the rows that could still merge two components.

        `is_outsider` marks rows outside their shingle's largest component. Of two similar texts,
        the lower-weight one has `reach >= total`, so a shingle without such a text is resolved. So
        is a shingle whose texts are all in one component.
        """
        labeled = Staged(self.with_component(rare_shingles))
        if not labeled.row_count:
            return labeled
        component_stats = labeled.compact.groupBy("shingle", "component").agg(
            count("*").alias("size"),
            F.min("total").alias("total"),
            F.max("reach").alias("reach"),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            (1 - F.max("size") / F.sum("size")).alias("outsider_share"),
            F.max(struct("size", "component")).alias("largest"),
            F.min("total").alias("least_total"),
            F.max("reach").alias("most_reach"),
            F.max(col("reach") >= col("total")).alias("has_lighter_end"),
        )
        unresolved = Staged(
            shingle_stats.filter("outsider_share > 0 AND has_lighter_end")
        )
        is_outsider = col("component") != col("largest.component")
        return Staged(
            lookup(
                labeled.rows,
                unresolved.rows,
                ["shingle"],
                ["node"],
                table_rows=unresolved.row_count,
            )
            .filter(col("reach") >= col("least_total"))
            .filter(col("total") <= col("most_reach"))
            .select(
                *labeled.rows.columns,
                is_outsider.alias("is_outsider"),
                "outsider_share",
            )
        )


def _select_pivots(df: DataFrame, pivot_count: int) -> DataFrame:
    """Hash each shingle's texts into buckets and select the most central text per bucket.

    The largest component gets `pivot_count` buckets. Texts outside it get fewer, because they are
    compared with all texts, while those inside it are only compared with those outside.
    """
    num_buckets = when(
        col("is_outsider"), ceil(pivot_count * col("outsider_share"))
    ).otherwise(pivot_count)
    bucketed = df.withColumn(
        "share", pmod(xxhash64("node", lit(pivot_count)), num_buckets)
    )
    centrality = [col("reach") / col("total"), "node"]
    return max_row_per_key(bucketed, ["shingle", "is_outsider", "share"], centrality)


def _pair_with_pivots(df: DataFrame, pivots: Staged) -> DataFrame:
    pivots_by_shingle = pivots.rows.select("shingle", struct("*").alias("pivot"))
    endpoints = ("node", "pivot.node")
    return (
        lookup(
            df, pivots_by_shingle, ["shingle"], ["node"], table_rows=pivots.row_count
        )
        .filter(col("component") != col("pivot.component"))
        .filter(
            (col("total") <= col("pivot.reach")) & (col("pivot.total") <= col("reach"))
        )
        .select(least(*endpoints).alias("left"), greatest(*endpoints).alias("right"))
    )


def _keep_similar(
    pairs: pa.RecordBatch, shingle_words: int, threshold: float
) -> Columns:
    def get_shingle_sets(side: str) -> WeightedSets:
        _, first_indices, inverse = np.unique(
            pairs[side], return_index=True, return_inverse=True
        )
        return compute_shingles(
            pairs[f"{side}_text"].take(first_indices), shingle_words
        ).take(inverse)

    is_similar = (
        weighted_jaccard(get_shingle_sets("left"), get_shingle_sets("right"))
        >= threshold
    )
    return {side: pairs[side].filter(is_similar) for side in ("left", "right")}


def _list_shingles(texts: pa.RecordBatch, shingle_words: int) -> Columns:
    sets = compute_shingles(texts["text"], shingle_words)
    rows = sets.elements.rows()
    return {
        "node": texts["node"].take(rows),
        "shingle": sets.elements.values,
        "weight": sets.weights,
        "total": sets.totals()[rows],
    }
