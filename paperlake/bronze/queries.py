"""Bronze jobs that run on a capture. Jobs that write data use a temporary lake."""

from pyspark.sql import DataFrame, SparkSession
from paperlake.ingest.quality import validate_records
from paperlake.lake import Lake
from paperlake.schema import RECORD_FIELDS
from paperlake.sources.capture import Capture


def _read_bronze_files(spark: SparkSession, capture_dir: str) -> DataFrame:
    return Capture(spark, capture_dir).read("bronze_files", spread=True)
