"""Connected components by iterative graph contraction.

In each pass, every task finds the components of its local edges and labels each with a root node.
A node seen by several tasks has several roots, and linking those roots gives the graph for the next
pass, until no edges remain. The edge count never grows, and because roots are chosen by hash it
shrinks geometrically: even a long chain takes a logarithmic number of passes.

The result is correct for any partitioning of the edges, so a high-degree node's edges can be split
across tasks. A node has at most one root per chunk of edges, regardless of its degree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from paperlake.operators.chunks import map_chunks
from paperlake.operators.contraction import Merges
from paperlake.settings import TASK_EDGES
from paperlake.workspace import Staged


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Label each `node` of the edges (`left`, `right`) with its `component`, a representative node.

    The first pass uses the existing partitioning, so co-locating related edges speeds it up. A
    self-loop is enough to include a node in the output. If `edge_count` is given and the edges fit
    in one chunk, only a single pass runs.
    """
    if edge_count is not None and edge_count <= TASK_EDGES.of(edges.sparkSession):
        return _find_local_roots(edges.coalesce(1), seed=0).withColumnRenamed(
            "root", "component"
        )
    passes = [Staged(_find_local_roots(edges, seed=0))]
    while passes[-1].row_count:
        root_edges = _build_root_edges(passes[-1].rows, seed=len(passes) - 1)
        passes.append(Staged(_find_local_roots(root_edges, seed=len(passes))))
    merges = [
        Merges(
            roots.rows.groupBy("node").agg(F.min("root").alias("parent")),
            roots.row_count,
        )
        for roots in passes[:-1] or passes
    ]
    return Merges.chain(merges).rows.withColumnRenamed("parent", "component")


def _rank(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    rank_cols = {
        f"{endpoint}_rank": _rank(endpoint, seed) for endpoint in ("left", "right")
    }
    node_type = edges.schema["left"].dataType.simpleString()
    return map_chunks(
        edges.select("left", "right").withColumns(rank_cols),
        TASK_EDGES.of(edges.sparkSession),
        f"node {node_type}, root {node_type}",
        _find_chunk_roots,
    )


def _build_root_edges(roots: DataFrame, seed: int) -> DataFrame:
    """Build edges that link each node's lowest-ranked root to its other roots."""
    min_root = min_by("root", _rank("root", seed)).over(Window.partitionBy("node"))
    edges = roots.select(min_root.alias("left"), col("root").alias("right"))
    return edges.filter(col("left") != col("right")).hint("rebalance", "left")


def _find_chunk_roots(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node of its component within this chunk."""
    endpoints = pa.concat_arrays(
        [*edges["left"].chunks, *edges["right"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[indices] = np.concatenate([edges["left_rank"], edges["right_rank"]])
    rank_order = np.argsort(ranks)
    left, right = np.argsort(rank_order)[indices].reshape(2, -1)
    roots = _union_find(left, right, len(nodes))
    return pa.table(
        {"node": nodes.take(rank_order), "root": nodes.take(rank_order[roots])}
    )


def _union_find(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    """Run vectorized union-find: hook each root to its smallest neighbour, then compress paths."""
    parents = np.arange(node_count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents
