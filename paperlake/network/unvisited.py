"""Track the part of the network that a breadth-first search has not visited yet."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paperlake.network.authorships import Network
from paperlake.settings import BROADCAST_ROWS
from paperlake.workspace import Staged, materialize


class UnvisitedAuthorships:
    """Authorships pre-partitioned by author and by paper, so a BFS level shuffles only its own rows.

    Both copies are cached from staged rows and are recomputed from them if an executor is lost.
    Hot author keys are salted. Whenever half of the remaining authors have been visited, their
    papers are pruned, so the many small levels at the end of the search scan little data.
    """

    def __init__(self, network: Network, author_count: int):
        self._busy = network.busy_authors
        self._author_count = author_count
        self._left_behind: list[Staged] = []
        self._lay_out(network.rows.select("paper_no", "author"))

    def coauthors_of(self, level: Staged) -> DataFrame:
        """Return every `author` of each paper written by an author in `level`.

        `via` is the paper's lexicographically smallest author in `level`.
        """
        papers = self._papers_of(level.rows).agg(F.min("author").alias("via"))
        return self._by_paper.join(papers.hint("shuffle_hash"), "paper_no")

    def leave(self, level: Staged) -> None:
        """Mark the level as visited, so its papers can be pruned."""
        self._left_behind.append(level)
        visited_count = sum(
            visited_level.row_count for visited_level in self._left_behind
        )
        if visited_count > max(
            self._author_count / 2, BROADCAST_ROWS.of(level.rows.sparkSession)
        ):
            visited_papers = self._papers_of(Staged.union(self._left_behind)).count()
            remaining = materialize(
                self._by_paper.join(visited_papers, "paper_no", "left_anti")
            )
            self.close()
            self._lay_out(remaining)
            self._author_count, self._left_behind = (
                self._author_count - visited_count,
                [],
            )

    def close(self) -> None:
        """Unpersist both cached DataFrames."""
        self._by_author.unpersist()
        self._by_paper.unpersist()

    def _papers_of(self, authors: DataFrame) -> GroupedData:
        replicated_authors = self._busy.copied(authors.select("author")).hint(
            "shuffle_hash"
        )
        return self._by_author.join(replicated_authors, ["author", "_salt"]).groupBy(
            "paper_no"
        )

    def _lay_out(self, authorships: DataFrame) -> None:
        by_author = self._busy.salted(authorships, ["paper_no"]).repartition(
            "author", "_salt"
        )
        self._by_author = by_author.persist(StorageLevel.DISK_ONLY)
        self._by_paper = authorships.repartition("paper_no").persist(
            StorageLevel.DISK_ONLY
        )
