"""Lake bootstrapping and the end-to-end pipeline from captured feed pages to gold."""

from pyspark.sql import DataFrame

from paperlake.gold.tables import refresh_gold
from paperlake.ingest.batches import Runs
from paperlake.ingest.deliveries import ingest_deliveries
from paperlake.ingest.pages import take_in_pages
from paperlake.lake import Lake
from paperlake.operators.phrases import get_tracked_phrases
from paperlake.silver.table import SilverTable
from paperlake.streaming.silver import load_published
from paperlake.workspace import stage_scope


def bootstrap_lake(lake: Lake, papers: DataFrame, watermarks: DataFrame) -> None:
    """Initialize a new lake from another system's keyed papers and watermarks."""
    SilverTable.of(lake).adopt(papers)
    for phrase in get_tracked_phrases(watermarks):
        lake.marks.adopt(watermarks, phrase)


def run_all_layers(lake: Lake, pages: DataFrame, runs: DataFrame) -> dict[str, int]:
    """Ingest the given runs' pages, merge the published batches into silver, and refresh gold.

    Each layer reads the previous layer's output. Rerunning leaves the papers unchanged. Returns
    the number of rows written to each gold table, or an empty dict if silver does not exist yet.
    """
    with stage_scope():
        ingest_deliveries(lake, take_in_pages(lake, pages), Runs.of(runs))
    silver = SilverTable.of(lake)
    load_published(lake, silver)
    return refresh_gold(lake) if silver.table.exists() else {}
