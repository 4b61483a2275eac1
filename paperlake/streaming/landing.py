"""Match the feed and bronze streams to measure how long each fetched record takes to land.

A stream-stream join would pair every fetch of an id with every landing of it, report a miss only
after the watermark has passed, and drop late data. Instead, both streams are written to tables,
and each micro-batch re-matches the fetches it can affect using one timeline per id. A miss is
reported immediately and corrected if the landing arrives later.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from paperlake.functions.text import has_text
from paperlake.functions.times import SECONDS_PER_DAY, seconds_between
from paperlake.lake import Lake
from paperlake.operators.merge import WhenMatched
from paperlake.operators.ordered import after, with_running_aggregates
from paperlake.operators.skew import lookup
from paperlake.sinks.commits import Increment
from paperlake.streaming.runner import drain
from paperlake.workspace import Staged

_DELAY_SCHEMA = (
    "record_no bigint, id string, fetched_at timestamp, landed_at timestamp, "
    "delay_seconds bigint, missed boolean"
)
_FETCH_COLUMNS = ("record_no", "id", "fetched_at")
_LANDING_COLUMNS = ("id", "landed_at")
_MICROS_PER_SECOND = 10**6


def match_landings(
    fetches: DataFrame, landings: DataFrame, deadline_seconds: int
) -> DataFrame:
    """As-of join each fetch to the first landing of its id between fetch time and the deadline."""
    # On equal timestamps, a fetch sorts before a landing (which has a null record_no).
    timeline = fetches.unionByName(landings, allowMissingColumns=True).withColumns(
        {"at": coalesce("fetched_at", "landed_at"), "is_landing": isnull("record_no")}
    )
    with_next_landing = with_running_aggregates(
        timeline,
        ["id"],
        ["at", "is_landing", "record_no"],
        next=after("min", col("landed_at")),
    )
    delay_micros = unix_micros("next") - unix_micros("fetched_at")
    landed_at = when(delay_micros <= deadline_seconds * _MICROS_PER_SECOND, col("next"))
    return with_next_landing.filter("NOT is_landing").select(
        *_FETCH_COLUMNS,
        landed_at.alias("landed_at"),
        seconds_between("fetched_at", landed_at).alias("delay_seconds"),
        landed_at.isNull().alias("missed"),
    )


def track_landings(
    lake: Lake,
    feed_stream: DataFrame,
    bronze_stream: DataFrame,
    deadline_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Process both streams in any arrival order. Return one row per fetched record with an id."""
    landings_table = lake.keyed_table("landings", _LANDING_COLUMNS)
    delays_table = lake.keyed_table("landing_delays", ["record_no"])
    deadline_micros = deadline_seconds * _MICROS_PER_SECOND

    def update_delays(batch_df: DataFrame, increment: Increment) -> None:
        event_micros = unix_micros(coalesce("fetched_at", "landed_at"))
        staged_batch = Staged(
            batch_df, first=F.min(event_micros), last=F.max(event_micros)
        )
        if not staged_batch.row_count:
            return
        min_micros = staged_batch.metrics["first"]
        max_micros = staged_batch.metrics["last"]
        new_landings = (
            staged_batch.rows.filter("record_no IS NULL")
            .select(*_LANDING_COLUMNS)
            .distinct()
        )
        landings_table.merge(
            new_landings, WhenMatched(update_if=lit(False)), increment=increment
        )

        fetches = staged_batch.rows.filter("record_no IS NOT NULL").select(
            *_FETCH_COLUMNS
        )
        if delays_table.exists():
            candidate_fetches = delays_table.read().filter(
                _in_time_range("fetched_at", min_micros - deadline_micros, max_micros)
            )
            landed_ids = new_landings.select("id").distinct()
            affected_fetches = lookup(
                candidate_fetches, landed_ids, ["id"], ["record_no"], "left_semi"
            )
            fetches = fetches.unionByName(affected_fetches.select(*_FETCH_COLUMNS))
        staged_fetches = Staged(fetches)
        landings_in_range = landings_table.read().filter(
            _in_time_range(
                "landed_at", min_micros - deadline_micros, max_micros + deadline_micros
            )
        )
        fetched_ids = staged_fetches.rows.select("id").distinct()
        candidate_landings = lookup(
            landings_in_range,
            fetched_ids,
            ["id"],
            ["landed_at"],
            "left_semi",
            staged_fetches.row_count,
        )
        delays = match_landings(
            staged_fetches.rows, candidate_landings, deadline_seconds
        )
        delays_table.merge(
            delays, expected_rows=staged_fetches.row_count, increment=increment
        )

    events = feed_stream.select(*_FETCH_COLUMNS).unionByName(
        bronze_stream.select(*_LANDING_COLUMNS), allowMissingColumns=True
    )
    drain(events.filter(has_text("id")), lake.progress("landing_delays"), update_delays)
    return delays_table.read_or_empty(_DELAY_SCHEMA)


def _in_time_range(column: str, start_micros: int, end_micros: int) -> Column:
    """Build a range filter. Its literal bounds push down to the Parquet scan to skip old files."""
    bounds = (timestamp_micros(lit(micros)) for micros in (start_micros, end_micros))
    return col(column).between(*bounds)
