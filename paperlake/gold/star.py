"""Star schema built from silver for dashboards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    date_from_unix_date,
    dayname,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    quarter,
    sequence,
    sort_array,
    unix_date,
    year,
)

from paperlake.functions.records import explode_authors, byline, published_ts
from paperlake.functions.text import has_text
from paperlake.functions.times import format_year_month, to_utc_date
from paperlake.lake import Lake
from paperlake.operators.skew import lookup
from paperlake.sinks.named_table import NamedTable


@dataclass(frozen=True)
class Star:
    """A fact table with one row per paper, a paper-author bridge table, and three dimensions."""

    fact: NamedTable
    bridge: NamedTable
    authors: NamedTable
    categories: NamedTable
    dates: NamedTable

    @classmethod
    def of(cls, lake: Lake) -> "Star":
        """Return the star schema backed by the five tables in `lake`."""
        names = (
            "fact_paper",
            "bridge_authorship",
            "dim_author",
            "dim_category",
            "dim_date",
        )
        return cls(*map(lake.table, names))

    def build(self, papers: DataFrame) -> None:
        """Overwrite all five tables.

        Surrogate keys are generated per partition, which avoids both a global sort and hash
        collisions. They are nondeterministic, so each dimension is written before it is joined.
        """
        facts = papers.select(
            "paper_id",
            "primary_category",
            unix_date(to_utc_date(published_ts())).alias("date_key"),
            array_size(byline()).alias("author_count"),
        )
        self.authors.overwrite(
            _build_dimension(explode_authors(papers), "author", "author_key")
        )
        self.categories.overwrite(
            _build_dimension(facts, "primary_category", "category_key")
        )
        with_category = _join_dimension(facts, self.categories, "primary_category")
        self.fact.overwrite(with_category.drop("primary_category"))
        self.bridge.overwrite(
            _join_dimension(
                _compute_author_credits(papers), self.authors, "author"
            ).drop("author")
        )
        self.dates.overwrite(_build_date_dimension(self.fact.read()))

    def joined(self) -> DataFrame:
        """Denormalize to one row per paper and author. A paper without authors has one row."""
        with_category = _join_dimension(
            self.fact.read(), self.categories, "category_key"
        )
        facts = _join_dimension(with_category, self.dates, "date_key")
        author_credits = _join_dimension(self.bridge.read(), self.authors, "author_key")
        return facts.join(author_credits, "paper_id", "left").select(
            "paper_id",
            "author",
            "author_key",
            "author_position",
            "credit",
            "primary_category",
            "category_key",
            "published_day",
        )


def _compute_author_credits(papers: DataFrame) -> DataFrame:
    """Return each author's first position in the author list and equal share of the credit."""
    positions = sequence(lit(1), array_size("authors")).alias("author_position")
    # Sorting by name and position puts duplicates directly after their first occurrence.
    entries = sort_array(arrays_zip(col("authors").alias("author"), positions))
    is_duplicate = get("entries", col("index") - 1)["author"].eqNullSafe(
        col("entry.author")
    )
    return (
        papers.withColumns({"entries": entries, "team_size": array_size(byline())})
        .select("*", posexplode_outer("entries").alias("index", "entry"))
        .filter(has_text("entry.author") & ~is_duplicate)
        .select("paper_id", "entry.*", (1 / col("team_size")).alias("credit"))
    )


def _build_dimension(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    return (
        df.select(value_col)
        .dropna()
        .distinct()
        .withColumn(key_col, monotonically_increasing_id())
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    day = date_from_unix_date("date_key")
    date_keys = facts.select("date_key").dropna().distinct()
    return date_keys.select(
        "date_key",
        day.alias("published_day"),
        year(day).alias("published_year"),
        quarter(day).alias("quarter_no"),
        format_year_month(day).alias("year_month"),
        dayname(day).alias("weekday"),
    )


def _join_dimension(df: DataFrame, dimension: NamedTable, join_key: str) -> DataFrame:
    return lookup(
        df, dimension.read(), [join_key], ["paper_id"], "left", dimension.rows_written()
    )
