"""One command per job, for a scheduler or a person to call."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paperlake.bronze.upkeep import archive_own_bronze, compact
from paperlake.catalog import discover_queries
from paperlake.gold.rollup import SUBJECT_SUMMARY, subject_summary
from paperlake.gold.star import Star
from paperlake.gold.tables import refresh_gold
from paperlake.ingest.pages import ingest_pages
from paperlake.ingest.quality import DEFAULT_MAX_REJECTION_RATE
from paperlake.ingest.run import (
    DEFAULT_PHRASE,
    QualityGateError,
    RunRequest,
    read_run_log,
)
from paperlake.ingest.window import DEFAULT_MAX_RESULTS
from paperlake.lake import DEFAULT_DATABASE, Lake
from paperlake.plans.all_layers import bootstrap_lake, run_all_layers
from paperlake.session import build_session
from paperlake.silver.columns import Precedence
from paperlake.silver.table import SilverTable
from paperlake.sources import bronze_json, feed_xml
from paperlake.sources.capture import Capture
from paperlake.streaming.queries import MONITORS
from paperlake.streaming.silver import (
    SCHEMA_EVOLUTION_FIELDS,
    load_files,
    load_published,
)
from paperlake.workspace import stage_scope

EXIT_GATE_FAILED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. A failed gate has its own exit code, as trying again would not help."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("paperlake").setLevel(logging.INFO)
    try:
        with stage_scope():
            options.command(options)
    except QualityGateError as failure:
        print(failure, file=sys.stderr)
        return EXIT_GATE_FAILED
    return 0


def _adopt(options: Namespace) -> None:
    """Start a lake from the papers and marks that a capture holds."""
    lake = _open_lake(options)
    read = Capture(lake.spark, options.capture).read
    bootstrap_lake(lake, read("stored_papers"), read("stored_marks"))


def _ingest(options: Namespace) -> None:
    """Take a phrase's new records from saved feed pages to bronze, and move its mark."""
    lake = _open_lake(options)
    request = RunRequest(
        options.phrase,
        options.end,
        options.max_results,
        options.max_rejection_rate,
        take_undated=not options.skip_undated,
        drain_mark_minute=options.drain_mark_minute,
        run_id=options.run_id,
    )
    ingest_pages(lake, feed_xml.read_folder(lake.spark, options.pages), request)


def _silver(options: Namespace) -> None:
    """Merge new bronze into silver: the lake's own batches, or a folder of JSON files."""
    lake = _open_lake(options)
    silver = SilverTable.of(lake, Precedence(options.precedence))
    if options.files:
        added = SCHEMA_EVOLUTION_FIELDS if options.newer_fields else ()
        load_files(
            lake, bronze_json.stream_folder(lake.spark, options.files), silver, added
        )
    else:
        load_published(lake, silver)


def _gold(options: Namespace) -> None:
    """Replace the gold tables from silver."""
    lake = _open_lake(options)
    refresh_gold(lake)
    if options.drill_down:
        papers = SilverTable.of(lake).read()
        Star.of(lake).build(papers)
        lake.table(SUBJECT_SUMMARY).overwrite(subject_summary(papers))


def _all(options: Namespace) -> None:
    """Take the pages and runs of a capture through bronze and silver to gold."""
    lake = _open_lake(options)
    read = Capture(lake.spark, options.capture).read
    run_all_layers(lake, read("feed_pages", spread=True), read("ingest_runs"))


def _follow(options: Namespace) -> None:
    """Bring the tables of a monitoring stream up to date with a growing capture."""
    lake = _open_lake(options)
    _write_or_show(MONITORS[options.name](lake.spark, options.capture, lake), options)


def _compact(options: Namespace) -> None:
    """Archive JSON files by landing day: the lake's own bronze, or a folder of them."""
    lake = _open_lake(options)
    if options.files:
        _write_or_show(
            compact(lake, bronze_json.read_folder(lake.spark, options.files)), options
        )
    else:
        _write_or_show(archive_own_bronze(lake), options)


def _mark(options: Namespace) -> None:
    """Show a phrase's mark, after setting it or taking it over from a JSON document if so asked."""
    marks = _open_lake(options).marks
    if options.set:
        marks.store(options.phrase, options.set)
    if options.document:
        marks.adopt_document(options.document, options.phrase)
    print(marks.read(options.phrase).isoformat())


def _papers(options: Namespace) -> None:
    """Read silver as an earlier commit left it."""
    _write_or_show(
        SilverTable.of(_open_lake(options)).as_of(options.commit_no), options
    )


def _sql(options: Namespace) -> None:
    """Answer SQL over the lake's tables."""
    _write_or_show(_open_lake(options).sql(options.text), options)


def _runs(options: Namespace) -> None:
    """Show the log of ingestion runs."""
    _write_or_show(
        read_run_log(_open_lake(options)).orderBy("finished_at", ascending=False),
        options,
    )


def _history(options: Namespace) -> None:
    """Show the commits of silver."""
    history = SilverTable.of(_open_lake(options)).history()
    _write_or_show(history.orderBy("commit_no", ascending=False), options)


def _restore(options: Namespace) -> None:
    """Put silver back to an earlier commit."""
    SilverTable.of(_open_lake(options)).restore(options.commit_no)


def _query(options: Namespace) -> None:
    """Run a ready-made query on a capture."""
    _write_or_show(
        discover_queries()[options.name](_get_session(options), options.capture),
        options,
    )


def _list(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.local_cores)


def _open_lake(options: Namespace) -> Lake:
    return Lake.open(_get_session(options), options.lake, options.database)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    on_lake = ArgumentParser(add_help=False)
    on_lake.add_argument("--lake", required=True, help="root folder of the lake")
    on_lake.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where its tables are named"
    )
    on_capture = ArgumentParser(add_help=False)
    on_capture.add_argument("--capture", required=True, help="folder of Parquet tables")
    with_result = ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    with_result.add_argument(
        "--rows", type=int, default=20, help="rows to print otherwise"
    )

    parser = ArgumentParser(prog="paperlake", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(command=command)
        return added

    add(_adopt, on_lake, on_capture)
    _add_run_options(add(_ingest, on_lake))
    _add_merge_options(add(_silver, on_lake))
    gold = add(_gold, on_lake)
    gold.add_argument(
        "--drill-down", action="store_true", help="also the star and the roll-up"
    )
    add(_all, on_lake, on_capture)
    add(_follow, on_lake, on_capture, with_result).add_argument(
        "name", choices=MONITORS
    )
    add(_compact, on_lake, with_result).add_argument(
        "--files", help="folder of another producer"
    )
    _add_watermark_options(add(_mark, on_lake))
    add(_papers, on_lake, with_result).add_argument("commit_no", type=int)
    add(_sql, on_lake, with_result).add_argument("text")
    add(_runs, on_lake, with_result)
    add(_history, on_lake, with_result)
    add(_restore, on_lake).add_argument("commit_no", type=int)
    add(_query, on_capture, with_result).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add(_list)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--pages",
        required=True,
        help="folder of the run's XML pages, with numbered names",
    )
    option("--phrase", default=DEFAULT_PHRASE)
    option(
        "--end", required=True, type=datetime.fromisoformat, help="end of the window"
    )
    option("--max-results", type=int, default=DEFAULT_MAX_RESULTS, help="0 for no cap")
    option("--max-rejection-rate", type=float, default=DEFAULT_MAX_REJECTION_RATE)
    option(
        "--skip-undated", action="store_true", help="for a folder that many runs share"
    )
    option(
        "--drain-mark-minute", action="store_true", help="cap only after that minute"
    )
    option("--run-id", help="names the outputs; a rerun under it replaces them")


def _add_watermark_options(parser: ArgumentParser) -> None:
    parser.add_argument("--phrase", default=DEFAULT_PHRASE)
    change = parser.add_mutually_exclusive_group()
    change.add_argument(
        "--set", type=datetime.fromisoformat, help="where the next run starts"
    )
    change.add_argument("--document", help="JSON file with a last_submitted_date")


def _add_merge_options(parser: ArgumentParser) -> None:
    precedences = [precedence.value for precedence in Precedence]
    parser.add_argument(
        "--files", help="folder of multi-line JSON files from another producer"
    )
    parser.add_argument(
        "--newer-fields", action="store_true", help="widen silver for those files"
    )
    parser.add_argument(
        "--precedence", choices=precedences, default=Precedence.LAST_ARRIVAL.value
    )
