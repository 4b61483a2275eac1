"""Graph contraction: merge nodes over several passes and resolve each node's final parent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from paperlake.operators.skew import lookup


@dataclass(frozen=True)
class Merges:
    """A `node` to `parent` mapping of at most `row_count` rows. Unmapped nodes are unchanged."""

    rows: DataFrame
    row_count: int

    def rename(
        self,
        df: DataFrame,
        node_col: str,
        salt_col: str,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the nodes in `node_col` with their parents. `origin` is passed to `lookup`."""
        parents = self.rows.select(
            col("node").alias(node_col), col("parent").alias("_parent")
        )
        joined = lookup(
            df, parents, [node_col], [salt_col], "left", self.row_count, origin
        )
        return joined.withColumn(node_col, coalesce("_parent", node_col)).select(
            *df.columns
        )

    def contract(self, edges: DataFrame) -> DataFrame:
        """Replace both endpoints (`left`, `right`) of each edge with their parents."""
        return self.rename(self.rename(edges, "left", "right"), "right", "left", edges)

    def followed_by(self, next_merges: "Merges") -> "Merges":
        """Compose two mappings by applying `next_merges` to each node's parent."""
        return Merges(next_merges.rename(self.rows, "parent", "node"), self.row_count)

    @staticmethod
    def chain(passes: Sequence["Merges"]) -> "Merges":
        """Compose all passes to map each node of the first pass to its final parent.

        Later passes are small, so they are joined first. Each pass must include every node that
        appears in a later pass, even if it only maps to itself.
        """
        composed = passes[-1]
        for earlier_pass in reversed(passes[:-1]):
            composed = earlier_pass.followed_by(composed)
        return composed
