"""The co-author network jobs, run on the stored papers of a capture."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.network import links
from paperlake.network.communities import detect_communities
from paperlake.network.influence import compute_influence
from paperlake.network.persons import resolve_persons
from paperlake.sources.capture import stored_papers


def coauthor_pairs(spark: SparkSession, capture_dir: str) -> DataFrame:
    """List the author pairs with more than one joint paper.

    Returns one row per pair, with the joint paper count, the first and last publication times, and
    a `strength` to which papers with more authors contribute less.
    """
    return links.find_repeat_coauthors(stored_papers(spark, capture_dir))


def coauthor_components(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Find the connected components of the co-author network.

    Returns one row per author, with their component's size and its lexicographically smallest
    author name.
    """
    return links.components(stored_papers(spark, capture_dir))


def author_influence(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Rank authors by PageRank, which reflects their co-authors as well as their paper count.

    Returns one row per author, with their paper count and a score within 1% of the exact value.
    Scores average 1.
    """
    return compute_influence(stored_papers(spark, capture_dir))


def collaboration_distance(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Compute each author's collaboration distance from the author with the most papers.

    Returns one row per author, with the shortest path length and the preceding co-author on that
    path (`via`). Both are null for unreachable authors.
    """
    return links.compute_author_distances(stored_papers(spark, capture_dir))


def research_communities(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Detect communities of authors who mostly publish with each other.

    Returns one row per author, with their community's size and its lexicographically smallest
    author name. The result is deterministic.
    """
    return detect_communities(stored_papers(spark, capture_dir))


def author_disambiguation(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Resolve each author name on a paper to a person, so that metrics can be computed per person.

    Returns one row per paper and author, with the person's ID, canonical name and signature count.
    Initials and spelling variants are merged, while namesakes are kept separate.
    """
    return resolve_persons(stored_papers(spark, capture_dir))
