"""Community detection by greedy modularity optimization with iterative graph contraction.

A paper with n authors adds an edge of weight 1/(n-1) between each pair of them. Each author starts
as a singleton group. In each pass, all groups merge in parallel with the neighbour that gives the
highest modularity gain, until modularity stops increasing. Weights are integers and ties are broken
by name, so the result does not depend on partitioning. Each undirected edge is shuffled as a single
row, and authors are represented by numeric node ids assigned in name order.

A paper is expanded into pairwise edges once it spans few enough groups. Until then it is kept as a
hyperedge, with one row per group, and generates only a limited set of candidate pairs. Every
candidate is scored on its full weight, from both pairwise edges and hyperedges.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from paperlake.network.authorships import Network, label_author_groups
from paperlake.operators.contraction import Merges
from paperlake.operators.skew import lookup
from paperlake.workspace import Staged, stage_and_clean_up, materialize

# Fixed-point scale for edge weights. Divisible by 1 to 16, so typical team sizes get exact weights.
_WEIGHT_SCALE = 720_720
# A paper spanning more groups than this stays a hyperedge instead of being expanded into pairs.
_SMALL_GROUP_COUNT = 16


def detect_communities(papers: DataFrame) -> DataFrame:
    """Return each author's community, labelled by its minimum author name, and its size."""

    def assign_communities() -> DataFrame:
        network = Network.of(papers)
        total_volume = max(network.shared_row_count, 1)
        authors = _assign_node_ids(network)
        indexed_authorships = network.with_authors(authors.rows).withColumn(
            "author", col("node")
        )
        graph = GroupGraph.of(Network(indexed_authorships))
        merge_history = [
            Merges(authors.rows.selectExpr("node", "node AS parent"), authors.row_count)
        ]
        while merges := _find_best_merges(graph, total_volume):
            contracted = graph.contracted(merges)
            if contracted.modularity(total_volume) <= graph.modularity(total_volume):
                break
            graph.links.release()
            merge_history = [*merge_history, merges]
            graph = contracted
        return authors.rows.join(Merges.chain(merge_history).rows, "node").select(
            "author", "parent"
        )

    return label_author_groups(
        stage_and_clean_up(papers.sparkSession, assign_communities).rows, "community"
    )


def _assign_node_ids(network: Network) -> Staged:
    """Assign each `author` a numeric `node` id that increases in name order."""
    with Staged(network.authors().select("author")) as names:
        sorted_names = names.rows.orderBy("author")
        return Staged(sorted_names.withColumn("node", monotonically_increasing_id()))


@dataclass(frozen=True)
class GroupGraph:
    """A weighted graph whose nodes are groups of authors.

    `links` holds the edges from papers that span few groups: one row per pair with `left` <=
    `right`, and a `weight` summed over both directions. A self-loop holds a group's internal weight
    and its `volume` across all papers. `crowds` holds the remaining papers as hyperedges: how many
    `members` of group `left` are among the `team_size` authors of `paper_no`.
    """

    links: Staged
    crowds: Staged

    @classmethod
    def of(cls, network: Network) -> "GroupGraph":
        """Build the initial graph, in which each author is a singleton group."""
        coauthorships = network.rows.filter("team_size > 1").withColumnRenamed(
            "author", "left"
        )
        self_loops = coauthorships.selectExpr(
            "left", "left AS right", "0L AS weight", "1L AS volume"
        )
        return cls._from(self_loops, coauthorships.withColumn("members", lit(1)))

    def contracted(self, merges: Merges) -> "GroupGraph":
        """Return the graph contracted by the given merges."""
        edges = merges.contract(self.links.rows)
        if not self.crowds.row_count:
            return GroupGraph(_aggregate_edges(edges), self.crowds)
        return self._from(edges, merges.rename(self.crowds.rows, "left", "paper_no"))

    def modularity(self, total_volume: int) -> float:
        """Compute the modularity of the current groups, whose volumes sum to `total_volume`."""
        internal_weight = sum(
            staged.metrics["inner"] or 0 for staged in (self.links, self.crowds)
        )
        return (
            internal_weight / _WEIGHT_SCALE / total_volume
            - int(self.links.metrics["squared_volumes"] or 0) / total_volume**2
        )

    def candidates(self) -> DataFrame:
        """Return the edges and hyperedge candidate pairs, each with its total one-way `weight`."""
        edges = self.links.rows.selectExpr("left", "right", "weight DIV 2 AS weight")
        edges = edges.filter("left < right")
        if not self.crowds.row_count:
            return edges
        pairs = (
            edges.drop("weight")
            .union(_hyperedge_candidate_pairs(self.crowds.rows))
            .filter("left < right")
        )
        all_weights = edges.union(_hyperedge_pair_weights(pairs, self.crowds))
        return materialize(
            all_weights.groupBy("left", "right").agg(F.sum("weight").alias("weight"))
        )

    @classmethod
    def _from(cls, edges: DataFrame, memberships: DataFrame) -> "GroupGraph":
        member_count = col("members")
        with Staged(
            memberships.repartition("paper_no")
            .groupBy("paper_no", "team_size", "left")
            .agg(F.sum(member_count).alias("members"))
            .withColumn(
                "is_crowd",
                count("*").over(Window.partitionBy("paper_no")) > _SMALL_GROUP_COUNT,
            )
        ) as paper_groups:
            hyperedges = paper_groups.rows.filter("is_crowd").drop("is_crowd")
            return cls(
                _aggregate_edges(
                    edges.unionByName(
                        _build_paper_edges(paper_groups.rows.filter("NOT is_crowd"))
                    )
                ),
                Staged(
                    hyperedges,
                    inner=F.sum(_edge_weight(member_count * (member_count - 1))),
                ),
            )


def _edge_weight(pair_count: Column) -> Column:
    """Return the scaled weight of `pair_count` co-author pairs within one paper."""
    return floor(pair_count * _WEIGHT_SCALE / (col("team_size") - 1)).alias("weight")


def _build_paper_edges(paper_groups: DataFrame) -> DataFrame:
    all_groups = expr("collect_list(struct(left AS right, members AS others))")
    pairs = paper_groups.withColumn(
        "all", all_groups.over(Window.partitionBy("paper_no"))
    )
    self_loop_flag = (col("left") == col("right")).cast("int")
    weight = _edge_weight(col("members") * (col("others") - self_loop_flag)) * (
        2 - self_loop_flag
    )
    return (
        pairs.select("*", inline("all"))
        .filter("left <= right")
        .select("left", "right", weight.alias("weight"), lit(0).alias("volume"))
    )


def _canonical_endpoints() -> list[Column]:
    return [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]


def _aggregate_edges(edges: DataFrame) -> Staged:
    aggregated = edges.groupBy(_canonical_endpoints()).agg(
        *(F.sum(c).alias(c) for c in ("weight", "volume"))
    )
    volume = col("volume").cast("decimal(18)")
    is_self_loop = col("left") == col("right")
    return Staged(
        aggregated,
        groups=count_if(is_self_loop),
        inner=F.sum(when(is_self_loop, col("weight"))),
        squared_volumes=F.sum(volume * volume),
    )


def _hyperedge_candidate_pairs(hyperedges: DataFrame) -> DataFrame:
    """Pair each group in a hyperedge with the largest group and with the next larger group."""
    size_window = Window.partitionBy("paper_no").orderBy(desc("members"), desc("left"))
    candidates = array(first("left").over(size_window), lag("left").over(size_window))
    pairs = hyperedges.withColumn("met", candidates).select(
        "left", explode("met").alias("right")
    )
    return pairs.select(_canonical_endpoints())


def _hyperedge_pair_weights(pairs: DataFrame, hyperedges: Staged) -> DataFrame:
    """Return the weight each hyperedge adds to each pair, joining from the lower-degree endpoint."""
    pairs = _join_endpoint_values(
        pairs, hyperedges.rows.groupBy("left").count(), "crowds", hyperedges.row_count
    )
    endpoints = expr(
        "if(left_crowds <= right_crowds, array(left, right), array(right, left))"
    )
    oriented_pairs = materialize(
        pairs.select(endpoints[0].alias("left"), endpoints[1].alias("right")).distinct()
    )
    right_memberships = hyperedges.rows.selectExpr(
        "paper_no", "left AS right", "members AS others"
    )
    joined = oriented_pairs.join(hyperedges.rows, "left").join(
        right_memberships, ["paper_no", "right"]
    )
    return joined.select(
        *_canonical_endpoints(), _edge_weight(col("members") * col("others"))
    )


def _join_endpoint_values(
    pairs: DataFrame, group_values: DataFrame, name: str, max_groups: int
) -> DataFrame:
    """Inner join a per-group value to both endpoints, as `left_<name>` and `right_<name>`."""
    joined = pairs
    for side, other_side in (("left", "right"), ("right", "left")):
        values = group_values.toDF(side, f"{side}_{name}")
        joined = lookup(
            joined, values, [side], [other_side], table_rows=max_groups, origin=pairs
        )
    return joined


def _find_best_merges(graph: GroupGraph, total_volume: int) -> Merges | None:
    """Map each group to the neighbour with the highest modularity gain; None if no gain is > 0."""
    self_loops = graph.links.rows.filter("left = right")
    volumes = self_loops.select("left", "volume")
    group_count = graph.links.metrics["groups"]
    edges = _join_endpoint_values(graph.candidates(), volumes, "volume", group_count)
    expected_weight = (
        col("left_volume").cast("double") * col("right_volume") / total_volume
    )
    both_directions = (
        "inline(array(struct(left, right), struct(right AS left, left AS right)))"
    )
    best_neighbours = (
        edges.withColumn("gain", col("weight") / _WEIGHT_SCALE - expected_weight)
        .filter("gain > 0")
        .selectExpr(both_directions, "gain")
        .union(self_loops.select("left", "right", lit(0.0)))
        .groupBy(col("left").alias("node"))
        .agg(F.max(struct("gain", "right"))["right"].alias("parent"))
    )
    # Break cycles: when two groups select each other, the lower node id becomes the parent.
    min_id = least("node", "parent")
    max_id = greatest("node", "parent")
    is_mutual = count("*").over(Window.partitionBy(min_id, max_id)) == 2
    parent = when(is_mutual, min_id).otherwise(col("parent"))
    assignments = Staged(
        best_neighbours.withColumn("parent", parent),
        moves=expr("count_if(node != parent)"),
    )
    merges = Merges(assignments.rows, assignments.row_count)
    if not assignments.metrics["moves"]:
        return None
    return Merges(materialize(merges.followed_by(merges).rows), assignments.row_count)
