"""Staged authorship data for reuse by iterative graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from paperlake.functions.records import explode_authors
from paperlake.operators.skew import HotKeys, with_group_aggregates
from paperlake.workspace import Staged, materialize


class Network:
    """Staged (`paper_no`, `author`, `team_size`) rows, with hot author keys for skewed joins."""

    def __init__(self, rows: DataFrame):
        self._staged = Staged(
            rows.select("paper_no", "author", "team_size"),
            shared=count_if(col("team_size") > 1),
        )
        self.rows = self._staged.rows
        self.shared_row_count: int = self._staged.metrics["shared"]
        self.busy_authors = HotKeys.find(self.rows, ["author"], self._staged.row_count)

    @classmethod
    def of(cls, papers: DataFrame) -> "Network":
        """Build the network using numeric surrogate keys, which shuffle and sort faster than ids."""
        keyed_papers = papers.withColumn("paper_no", monotonically_increasing_id())
        return cls(explode_authors(keyed_papers, "paper_no"))

    def with_authors(self, author_attributes: DataFrame) -> DataFrame:
        """Inner join the authorships with per-author attributes."""
        return self.busy_authors.join(self.rows, author_attributes, ["paper_no"])

    def authors(self) -> DataFrame:
        """Return each `author` with their `paper_count`."""
        return self.rows.groupBy("author").agg(count("*").alias("paper_count"))

    def __enter__(self) -> "Network":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._staged.release()


def label_author_groups(memberships: DataFrame, label_col: str) -> DataFrame:
    """Label each (author, group) row with the group's minimum author name and its size."""
    groups = materialize(memberships.toDF("author", "group"))
    aggregates = {label_col: F.min("author"), f"{label_col}_size": count("*")}
    return with_group_aggregates(groups, ["group"], ["author"], **aggregates).drop(
        "group"
    )
