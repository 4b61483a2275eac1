"""The silver schema and the precedence rules for merging records of the same paper.

Every silver row has an `arrival` struct with its source and its position in that source. Merges
compare these positions, so the result is the same however the input is batched or replayed.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    struct,
    when,
)

from paperlake.functions.records import published_ts, version_no
from paperlake.functions.times import year_month
from paperlake.schema import RECORD_FIELDS, RECORD_SCHEMA

DERIVED_COLUMNS = (
    "published_ts",
    "year_month",
    "authors_str",
    "categories_str",
    "ingested_at",
)
SILVER_COLUMNS = ("paper_id", *RECORD_FIELDS, *DERIVED_COLUMNS, "batch_id")
STORED_COLUMNS = (*SILVER_COLUMNS, "version_no", "arrival")

# A delivery is a batch, a file or a run. Each source populates only the fields that apply to it.
_ARRIVAL_ORDER_FIELDS = {
    "landed_at": "timestamp",
    "delivery_no": "bigint",
    "page_no": "bigint",
    "row_no": "bigint",
}
ARRIVAL_TYPE = "struct<source string, {}>".format(
    ", ".join(map(" ".join, _ARRIVAL_ORDER_FIELDS.items()))
)
SILVER_SCHEMA = (
    f"paper_id string, {RECORD_SCHEMA}, published_ts timestamp, year_month string, "
    "authors_str string, categories_str string, ingested_at timestamp, batch_id bigint, "
    f"version_no bigint, arrival {ARRIVAL_TYPE}"
)


class Precedence(Enum):
    """Conflict resolution rule for a paper: keep the latest delivery or the highest version."""

    LAST_ARRIVAL = "last-arrival"
    NEWEST_VERSION = "newest-version"

    @property
    def order(self) -> list[str]:
        """The columns that rank rows within one source. The greatest row takes precedence."""
        delivery_columns = ["arrival.landed_at", "arrival.delivery_no"]
        position_columns = ["arrival.page_no", "arrival.row_no"]
        if self is Precedence.NEWEST_VERSION:
            return ["version_no", *delivery_columns, *position_columns]
        return [*delivery_columns, "version_no", *position_columns]

    def source_wins(self) -> Column:
        """Return the merge's update condition.

        Positions from different sources are not comparable, so the incoming row counts as later.
        """
        source_order, target_order = (
            struct(*(f"{side}.{name}" for name in self.order))
            for side in ("source", "target")
        )
        cross_source_condition = lit(True)
        if self is Precedence.NEWEST_VERSION:
            cross_source_condition = col("source.version_no") >= col(
                "target.version_no"
            )
        same_source = col("source.arrival.source") == col("target.arrival.source")
        return when(same_source, source_order >= target_order).otherwise(
            cross_source_condition
        )


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add the published timestamp and month, comma-separated lists and `ingested_at` if missing."""
    derived_columns = {
        "published_ts": published_ts(),
        "authors_str": concat_ws(", ", "authors"),
        "categories_str": concat_ws(", ", "categories"),
    }
    if "ingested_at" not in records.columns:
        derived_columns["ingested_at"] = current_timestamp()
    return records.withColumns(derived_columns).withColumn(
        "year_month", year_month("published_ts")
    )


def from_bronze_rows(rows: DataFrame) -> DataFrame:
    """Build merge input from numbered bronze rows, keeping `batch_id`. Higher batches are later."""
    arrival = _arrival_struct(
        "bronze", delivery_no=col("batch_id"), row_no=col("row_no")
    )
    return rows.select(*RECORD_FIELDS, "batch_id", arrival)


def from_bronze_files(
    records: DataFrame, batch_id: int, *extra_columns: str
) -> DataFrame:
    """Build merge input from bronze file records, with precedence by file landing time."""
    position = {
        "landed_at": col("landed_at"),
        "delivery_no": col("file_no"),
        "row_no": col("pos"),
    }
    return records.select(
        *RECORD_FIELDS,
        *extra_columns,
        _batch_id_column(batch_id),
        _arrival_struct("files", **position),
    )


def from_published(records: DataFrame, batch_id: int) -> DataFrame:
    """Build merge input from published ingestion batches, with precedence by delivery time.

    Among runs delivered at the same time, the higher run number counts as later.
    """
    position = {
        "landed_at": col("delivered_at"),
        "delivery_no": col("run_no"),
        "page_no": col("page_no"),
        "row_no": coalesce("record_no", "pos"),
    }
    return records.select(
        *RECORD_FIELDS, _batch_id_column(batch_id), _arrival_struct("runs", **position)
    )


def from_stored(papers: DataFrame) -> DataFrame:
    """Convert already keyed papers to silver rows, preserving `batch_id` and `ingested_at`."""
    metadata_columns = {
        "version_no": version_no(),
        "arrival": _arrival_struct("stored"),
    }
    return (
        with_derived_columns(papers)
        .withColumns(metadata_columns)
        .select(*STORED_COLUMNS)
    )


def _arrival_struct(source: str, **position: Column) -> Column:
    fields = [
        lit(position.get(name)).cast(data_type).alias(name)
        for name, data_type in _ARRIVAL_ORDER_FIELDS.items()
    ]
    return struct(lit(source).alias("source"), *fields).alias("arrival")


def _batch_id_column(batch_id: int) -> Column:
    return lit(batch_id).cast("bigint").alias("batch_id")
