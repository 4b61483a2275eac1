"""Alert once when a paper that is new to the lake mentions a tracked phrase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paperlake.functions.records import with_paper_key
from paperlake.lake import Lake
from paperlake.operators.merge import WhenMatched
from paperlake.operators.phrases import explode_by_phrase
from paperlake.operators.ranking import min_row_per_key
from paperlake.sinks.commits import Increment
from paperlake.streaming.runner import drain
from paperlake.workspace import materialize


def raise_alerts(
    lake: Lake, bronze_stream: DataFrame, stored_papers: DataFrame, phrases: list[str]
) -> DataFrame:
    """Process a bronze stream and return the alerts table, with one row per phrase and paper.

    An alert is raised exactly once, when its row is inserted. The row holds the paper's first
    mention and is updated in place if an earlier mention arrives late.
    """
    keys = ["phrase", "paper_id"]
    alerts_table = lake.keyed_table("phrase_alerts", keys)
    mentions = explode_by_phrase(with_paper_key(bronze_stream), phrases).select(
        *keys, "batch_id", "row_no", "title", "landed_at"
    )
    is_earlier = expr(
        "(source.batch_id, source.row_no) < (target.batch_id, target.row_no)"
    )

    def upsert_alerts(batch_df: DataFrame, increment: Increment) -> None:
        first_mentions = materialize(
            min_row_per_key(batch_df, keys, ["batch_id", "row_no"])
        )
        # Semi-join first so that a small micro-batch doesn't shuffle every stored paper's key.
        existing_papers = stored_papers.join(first_mentions, "paper_id", "left_semi")
        new_alerts = first_mentions.join(
            existing_papers, "paper_id", "left_anti"
        ).select(*mentions.columns)
        alerts_table.merge(
            new_alerts, WhenMatched(update_if=is_earlier), increment=increment
        )

    drain(mentions, lake.progress("phrase_alerts"), upsert_alerts)
    return alerts_table.read_or_empty(mentions.schema)
