"""Co-author graph analysis: repeat co-authors, connected components and shortest-path distances."""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from paperlake.functions.records import explode_authors, byline, published_ts
from paperlake.network.authorships import Network, label_author_groups
from paperlake.network.unvisited import UnvisitedAuthorships
from paperlake.operators.components import connected_components
from paperlake.operators.pairs import aggregate_pairs
from paperlake.operators.skew import with_group_aggregates
from paperlake.workspace import Staged, materialize


def find_repeat_coauthors(papers: DataFrame) -> DataFrame:
    """Return the author pairs with at least two joint papers, with no limit on author list length.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007). Each author's largest paper is excluded
    from candidate generation. Two authors with two joint papers still share one of the remaining
    papers, while a huge one-off collaboration generates no candidates. The one excluded paper that
    a candidate pair may also share is then joined back, which makes the result exact.
    """
    authorships = explode_authors(papers, published_ts().alias("published_ts"))
    coauthorships = materialize(authorships.filter("team_size > 1"))
    largest_paper = F.max(struct("team_size", "paper_id"))
    teams = (
        with_group_aggregates(
            coauthorships, ["author"], ["paper_id"], least_size=2, largest=largest_paper
        )
        .filter("paper_id != largest.paper_id")
        .groupBy("paper_id", "team_size", "published_ts")
        .agg(collect_list(struct("largest", "author")).alias("team"))
    )
    pair_weight = 1 / (col("team_size") - 1)
    paper_metrics = {
        "paper_count": lit(1),
        "strength": pair_weight,
        "first_published": col("published_ts"),
        "last_published": col("published_ts"),
    }
    candidates = aggregate_pairs(
        teams.withColumns(paper_metrics),
        "team",
        paper_count=F.sum,
        strength=F.sum,
        first_published=F.min,
        last_published=F.max,
    )

    # Pairs are ordered by excluded paper, and only the smaller one (`first`'s) can be shared.
    shares_excluded_paper = expr(
        "paper_id = first.largest.paper_id AND author = second.author"
    )
    return (
        candidates.join(coauthorships, shares_excluded_paper, "left")
        .select(
            least("first.author", "second.author").alias("author_a"),
            greatest("first.author", "second.author").alias("author_b"),
            (col("paper_count") + isnotnull("paper_id").cast("int")).alias(
                "paper_count"
            ),
            (col("strength") + coalesce(pair_weight, lit(0))).alias("strength"),
            least("first_published", "published_ts").alias("first_published"),
            greatest("last_published", "published_ts").alias("last_published"),
        )
        .filter("paper_count >= 2")
    )


def components(papers: DataFrame) -> DataFrame:
    """Return each author's connected component.

    Linking every author of a paper to its first author is enough to preserve connectivity.
    """
    star_edges = explode_authors(papers, get(byline(), 0).alias("left"))
    node_components = connected_components(
        star_edges.withColumnRenamed("author", "right")
    )
    return label_author_groups(node_components, "component")


def compute_author_distances(papers: DataFrame, origin: str | None = None) -> DataFrame:
    """Return each author's hop count from `origin`, by default the author with the most papers.

    `via` is the lexicographically smallest co-author one hop closer to the origin. Runs a
    breadth-first search until the frontier is empty. A level's neighbours are all in that level or
    an adjacent one, so only the last two levels are needed to filter out visited authors.
    """
    network = Network.of(papers)
    authors = Staged(network.authors())
    origin_candidates = (
        authors.rows if origin is None else authors.rows.filter(col("author") == origin)
    )
    origin_df = origin_candidates.orderBy(desc("paper_count"), "author").limit(1)
    null_author = lit(None).cast("string")
    levels = [
        Staged(
            origin_df.select(
                "author", lit(0).alias("distance"), null_author.alias("via")
            )
        )
    ]
    with closing(UnvisitedAuthorships(network, authors.row_count)) as unvisited:
        while levels[-1].row_count:
            next_frontier = (
                unvisited.coauthors_of(levels[-1])
                .select("author", lit(len(levels)).alias("distance"), "via")
                .union(Staged.union(levels[-2:]))
                .groupBy("author")
                .agg(F.min("distance").alias("distance"), F.min("via").alias("via"))
                .filter(col("distance") == len(levels))
            )
            levels.append(Staged(next_frontier))
            unvisited.leave(levels[-2])
    return authors.rows.select("author").join(Staged.union(levels), "author", "left")
