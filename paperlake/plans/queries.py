"""The end-to-end pipeline, run on a captured dataset and written to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.gold.tables import CATEGORY_TRENDS, sort_for_display
from paperlake.lake import Lake
from paperlake.plans.all_layers import run_all_layers
from paperlake.silver.table import SilverTable
from paperlake.sources.capture import Capture


def feed_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Process captured pages through every layer, starting from the stored papers.

    Record limits, validation and quality gates apply to each listed run independently, and the
    later run takes precedence in silver. Returns the refreshed `category_trends` table.
    """
    read = Capture(spark, folder).read
    lake = Lake.scratch(spark)
    SilverTable.of(lake).adopt(read("stored_papers"))
    run_all_layers(lake, read("feed_pages", spread=True), read("ingest_runs"))
    return sort_for_display(lake.table(CATEGORY_TRENDS).read())
