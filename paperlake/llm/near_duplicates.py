"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

1. Exact duplicates are collapsed into one node, with the signature of their text (see `darts`).
2. Nodes whose signatures match on an entire band are hashed to the same bucket.
3. Each node is compared exactly with the leader of each of its buckets (see `links`). A group of
   near duplicates therefore needs about one comparison per member, regardless of its size.
4. An edge can only be missing where a bucket's non-leader nodes still span several clusters. Those
   nodes go through an exact search, so no bucket is ever capped or expanded into all its pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from paperlake.llm.arrays import Ragged, splitmix64
from paperlake.llm.darts import signatures
from paperlake.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    original_id,
    unnest_document,
    text_or_empty,
    join_results,
)
from paperlake.llm.links import SimilarityGraph, compute_shingles
from paperlake.llm.tasks import apply_arrow_udf
from paperlake.operators.skew import broadcast_if_small, lookup, with_group_aggregates
from paperlake.workspace import Staged, stage_and_clean_up, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Two texts match if their shingles of `shingle_words` words have a similarity of at least
    `threshold`. Words are whitespace-separated and case-insensitive. The probability of missing a
    match is at most `(1 - threshold ** band_size) ** bands`: 1 in 20,000 with the defaults, and
    1 in 5 billion at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the minimum id in the document's cluster, and `class_size`, its row count.

    Clusters are the connected components of matching texts. Null, empty and blank texts are
    duplicates of each other. Texts shorter than a shingle match only if they have the same words.
    Null ids sort last, and repeated rows count as duplicates. Long texts are compared in full, and
    the threshold is inclusive. Extra columns are preserved unless their names collide with an
    output column. Empty input produces empty output.
    """
    joined = join_results(documents, _stage_cluster_members(documents, config))
    return unnest_document(
        joined.withColumn("id", coalesce("class_id", "id")),
        class_id=original_id(),
        class_size=coalesce("class_size", lit(1)),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster (see `cluster_near_duplicates`)."""
    members = _stage_cluster_members(documents, config)
    retained = join_results(documents, members).filter("is_keeper IS NOT FALSE")
    if members.metrics["repeated_keepers"]:
        deduplicated = retained.filter("is_repeated").dropDuplicates(list(DOCUMENT_KEY))
        retained = retained.filter("is_repeated IS NOT TRUE").unionByName(deduplicated)
    return unnest_document(retained)


def _stage_cluster_members(documents: DataFrame, config: SimilarityConfig) -> Staged:
    """Stage the keys of documents in multi-row clusters, with their cluster and dedup flags."""

    def build_members() -> DataFrame:
        texts = select_keyed_texts(documents)
        bands = apply_arrow_udf("array<bigint>", _band_hashes, ["text"], config).alias(
            "bands"
        )
        digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
        fingerprints = materialize(texts.select(*DOCUMENT_KEY, digest, bands))
        clusters = Staged(_compute_clusters(fingerprints, texts, config))
        return (
            lookup(
                fingerprints,
                clusters.rows,
                ["digest"],
                DOCUMENT_KEY,
                table_rows=clusters.row_count,
            )
            .withColumn("is_keeper", struct(*DOCUMENT_KEY) == col("keeper"))
            .groupBy(
                *DOCUMENT_KEY,
                col("keeper.id").alias("class_id"),
                "class_size",
                "is_keeper"
            )
            .agg((count("*") > 1).alias("is_repeated"))
        )

    repeated_keepers = expr("count_if(is_keeper AND is_repeated)")
    return stage_and_clean_up(
        documents.sparkSession, build_members, repeated_keepers=repeated_keepers
    )


def _compute_clusters(
    fingerprints: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `keeper` and `class_size` for each text `digest` in a multi-row cluster."""
    nodes = materialize(
        fingerprints.groupBy("digest", "text_hash", "bands")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    node_components = _build_similarity_graph(nodes, texts, config).with_component(
        nodes.drop("bands")
    )
    component_stats = node_components.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    clusters = Staged(component_stats.filter(col("class_size") > 1))
    clustered = lookup(
        node_components,
        clusters.rows,
        ["component"],
        ["node"],
        table_rows=clusters.row_count,
    )
    return clustered.select("digest", "keeper", "class_size")


def _build_similarity_graph(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> SimilarityGraph:
    """Build the similarity graph from the LSH buckets.

    A bucket's leader is its node with the minimum id, as the earliest is most likely the original.
    """
    bucketed = nodes.select("node", "id", explode("bands").alias("bucket"))
    with_leaders = with_group_aggregates(
        bucketed,
        ["bucket"],
        ["node"],
        least_size=2,
        mostly_unique=True,
        leader=min_by("node", "id"),
    )
    members = materialize(with_leaders.filter("leader IS NOT NULL").drop("id"))
    non_leaders = members.filter("node != leader")
    graph = SimilarityGraph(
        _fetch_node_texts(
            nodes.join(members.select("node").distinct(), "node", "left_semi"), texts
        ),
        non_leaders.selectExpr("leader AS left", "node AS right"),
        config.shingle_words,
        config.threshold,
    )
    unresolved = Staged(_find_nodes_in_mixed_buckets(graph.with_component(non_leaders)))
    if unresolved.row_count:
        graph.complete(unresolved.rows)
    return graph


def _fetch_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize each `node`'s `text`, so the corpus is read once for all comparisons."""
    node_keys = Staged(nodes.select(*DOCUMENT_KEY, "node"))
    joined = texts.join(
        broadcast_if_small(node_keys.rows, node_keys.row_count), list(DOCUMENT_KEY)
    )
    return materialize(joined.select("node", "text").dropDuplicates(["node"]))


def _find_nodes_in_mixed_buckets(non_leaders: DataFrame) -> DataFrame:
    """Return non-leader nodes that share a bucket with a non-leader from another component."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_divided")
    mixed_buckets = Staged(
        non_leaders.groupBy("bucket").agg(is_mixed).filter("is_divided")
    )
    matched = lookup(
        non_leaders,
        mixed_buckets.rows,
        ["bucket"],
        ["node"],
        "left_semi",
        mixed_buckets.row_count,
    )
    return matched.select("node").distinct()


def _band_hashes(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    shingles = compute_shingles(texts, config.shingle_words)
    minhashes = signatures(shingles, config.bands * config.band_size)
    hashes = splitmix64(minhashes.reshape(-1, config.band_size).sum(axis=1))
    return Ragged(hashes, np.arange(len(texts) + 1) * config.bands).to_arrow()
