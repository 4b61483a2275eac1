"""End-to-end tests of the CLI commands, invoked as a scheduler would invoke them."""

from pathlib import Path

import pytest
from paperlake.catalog import discover_queries
from paperlake.cli import EXIT_GATE_FAILED, main
from paperlake.ingest.pages import get_page_quarantine
from paperlake.sinks.marks import DEFAULT_WATERMARK
from tests.samples import make_file_body, make_page_body, record
from tests.support import collect_sorted_column


@pytest.fixture
def command(lake):
    def run_command(name, *args):
        return main(
            [name, "--lake", lake.root, "--database", lake.database, *map(str, args)]
        )

    return run_command


def save_page(pages_dir, page_no, records):
    pages_dir.mkdir(exist_ok=True)
    (pages_dir / f"page-{page_no}.xml").write_text(make_page_body(records), "utf-8")


def test_two_daily_runs_can_be_queried_and_restored(command, lake, tmp_path, capsys):
    pages_dir = tmp_path / "pages"
    for day, paper in ((10, "1v1"), (11, "1v2")):
        save_page(pages_dir, day, [record(paper, published=f"2024-01-{day}T10:00:00Z")])
        assert (
            command("ingest", "--pages", pages_dir, "--end", f"2024-01-{day + 1}") == 0
        )
        assert command("silver") == 0
    assert command("gold") == 0
    assert command("sql", "SELECT title FROM papers_enriched") == 0
    assert command("runs") == command("history") == 0
    output = capsys.readouterr().out
    assert "Paper 1v2" in output and "published" in output and "merge" in output

    assert command("restore", 0) == 0
    assert collect_sorted_column(lake.sql("SELECT * FROM papers_silver"), "title") == [
        "Paper 1v1"
    ]


def test_quality_gate_failure_returns_dedicated_exit_code(
    command, lake, tmp_path, capsys
):
    save_page(tmp_path / "pages", 1, [record(title=" ")])
    (tmp_path / "pages" / "page-2.xml").write_text("busy")
    assert (
        command("ingest", "--pages", tmp_path / "pages", "--end", "2024-02-01")
        == EXIT_GATE_FAILED
    )
    assert "rejected 1 of 1 records" in capsys.readouterr().err
    assert collect_sorted_column(get_page_quarantine(lake).read(), "body") == ["busy"]


def test_rerun_ingests_refetched_page(command, lake, tmp_path):
    pages_dir = tmp_path / "pages"
    save_page(pages_dir, 2, [record("2v1", published="2024-01-20T00:00:00Z")])
    (pages_dir / "page-1.xml").write_text("busy")
    assert command("ingest", "--pages", pages_dir, "--end", "2024-02-01") == 0
    save_page(pages_dir, 1, [record("1v1")])
    assert command("ingest", "--pages", pages_dir, "--end", "2024-02-01") == 0
    assert collect_sorted_column(lake.bronze.read(), "title") == [
        "Paper 1v1",
        "Paper 2v1",
    ]


def test_all_command_populates_empty_lake(command, lake, sample):
    assert command("all", "--capture", sample.folder) == 0
    assert lake.sql("SELECT * FROM ingest_ledger").count() == len(
        sample.table("ingest_runs")
    )
    assert lake.table("papers_enriched").rows_written() > 0


def test_adopt_imports_papers_and_watermarks_and_gold_builds(command, lake, sample):
    assert (
        command("adopt", "--capture", sample.folder)
        == command("gold", "--drill-down")
        == 0
    )
    assert lake.marks.read("artificial intelligence") > DEFAULT_WATERMARK
    assert lake.table("fact_paper").rows_written() == len(sample.table("stored_papers"))


def test_monitor_resumes_from_checkpoint(command, lake, sample):
    for _ in range(2):
        assert command("follow", "quality-windows", "--capture", sample.folder) == 0
    (total_input,) = lake.sql("SELECT sum(total_input) FROM quality_windows").first()
    assert total_input == 4 * len(sample.table("feed_records"))


def test_external_files_are_merged_and_archived(command, lake, tmp_path, capsys):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "batch.json").write_text(
        make_file_body([record("1v1"), record("1v2")])
    )
    assert (
        command("silver", "--files", input_dir)
        == command("compact", "--files", input_dir)
        == 0
    )
    assert "landing_day" in capsys.readouterr().out
    assert collect_sorted_column(lake.sql("SELECT * FROM papers_silver"), "title") == [
        "Paper 1v2"
    ]


def test_table_history_and_previous_versions_are_readable(
    command, lake, sample, tmp_path
):
    assert (
        command("adopt", "--capture", sample.folder)
        == command("gold")
        == command("gold")
        == 0
    )
    sql_template = "SELECT operation FROM papers_silver_history UNION ALL SELECT operation FROM {}_history"
    assert (
        command(
            "sql",
            sql_template.format("category_trends"),
            "--output",
            tmp_path / "history",
        )
        == 0
    )
    history_df = lake.spark.read.parquet(str(tmp_path / "history"))
    assert collect_sorted_column(history_df, "operation") == [
        "create",
        "overwrite",
        "overwrite",
    ]
    assert command("papers", 0) == 0


def test_watermark_can_be_shown_imported_and_rewound(command, lake, tmp_path, capsys):
    watermark_file = tmp_path / "mark.json"
    watermark_file.write_text(
        '{\n "last_submitted_date": "2024-02-03T04:05:06Z", "updated_at": "x"\n}'
    )
    for args in ([], ["--document", watermark_file], ["--set", "2021-01-01"]):
        assert command("mark", *args) == 0
    watermarks = [line[:19] for line in capsys.readouterr().out.splitlines()]
    assert watermarks == [
        "2024-01-01T00:00:00",
        "2024-02-03T04:05:06",
        "2021-01-01T00:00:00",
    ]

    save_page(tmp_path / "pages", 1, [record(published="2022-05-01T00:00:00Z")])
    assert command("ingest", "--pages", tmp_path / "pages", "--end", "2024-01-01") == 0
    assert lake.bronze.read().count() == 1


def test_query_command_writes_all_rows(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "published_date_check",
            "--capture",
            sample.folder,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == len(sample.table("feed_records"))


def test_every_query_is_listed_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in docs] == []
