"""A content-addressed archive of WARC records with deduplicated payloads.

The archive is a Parquet table with two partitions. `part=payload` stores each distinct payload,
keyed by its SHA-256. `part=head` stores each record's raw header block and payload address.
Addresses are computed from the bytes, never taken from a header, and are verified on read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline_outer,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from paperlake import files
from paperlake.llm import warc
from paperlake.operators.skew import lookup

_SCHEMA = "address binary, bytes binary, payload_address binary, part string"


@dataclass(frozen=True)
class Archive:
    """A WARC archive at `location`, created by `add`. Concurrent writers are not supported."""

    spark: SparkSession
    location: str

    def add(self, records_df: DataFrame) -> None:
        """Append headers and payloads that are not yet stored. Safe to retry after a failure.

        Identical records are deduplicated, and empty payloads produce no payload row. See
        `warc.split` for the handling of null and malformed records.
        """
        payload_address = when(length("payload") > 0, _content_address(col("payload")))
        parts = array(
            _part_struct("head", _head_address("head"), "head", col("payload_address")),
            _part_struct(
                "payload", col("payload_address"), "payload", lit(None).cast("binary")
            ),
        )
        files.make_folder(self.spark, self.location)
        (
            warc.split(records_df)
            .withColumn("payload_address", payload_address)
            .select(inline_outer(parts))
            .filter(col("address").isNotNull())
            .dropDuplicates(["part", "address"])
            .join(self._rows(), ["part", "address"], "left_anti")
            .write.parquet(
                self.location, "append", partitionBy="part", compression="zstd"
            )
        )

    def records(self) -> DataFrame:
        """Reconstruct the stored records byte for byte. Corrupt or missing parts raise an error."""
        headers_df = self._verified("head", _head_address("bytes")).drop("address")
        payloads_df = self.payloads().withColumnRenamed("address", "payload_address")
        has_no_payload = col("payload_address").isNull()
        joined_df = lookup(
            headers_df.filter(~has_no_payload),
            payloads_df,
            ["payload_address"],
            ["head"],
            "left",
        )
        missing_error = raise_error(
            concat(lit("missing payload "), F.hex("payload_address"))
        )
        records_df = joined_df.select(
            warc.joined(col("head"), coalesce("payload", missing_error))
        )
        return records_df.union(
            headers_df.filter(has_no_payload).select(warc.joined(col("head"), lit(b"")))
        )

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `address`."""
        return self._verified("payload", _content_address(col("bytes"))).drop(
            "payload_address"
        )

    def _verified(self, part: str, actual_address: Column) -> DataFrame:
        checksum_error = raise_error(concat(lit(f"damaged {part} "), F.hex("address")))
        content = when(actual_address == col("address"), col("bytes")).otherwise(
            checksum_error
        )
        partition_df = self._rows().filter(col("part") == part)
        return partition_df.select("address", "payload_address", content.alias(part))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.location)


def _content_address(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _head_address(header_col: str) -> Column:
    """Hash the header with its payload address, so that the result identifies the whole record."""
    return _content_address(concat(header_col, coalesce("payload_address", lit(b""))))


def _part_struct(
    part: str, address: Column, content_col: str, payload_address: Column
) -> Column:
    return struct(
        address.alias("address"),
        col(content_col).alias("bytes"),
        payload_address.alias("payload_address"),
        lit(part).alias("part"),
    )
