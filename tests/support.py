"""Test helpers for converting rows between Python, Parquet and Spark, and comparing them."""

import io
import os
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperlake import build_session
from paperlake.catalog import discover_queries
from paperlake.sources.capture import SCHEMAS
from tests.samples import record

# Force small datasets through the large-data code paths, in a time zone far from UTC.
STRESS_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.paperlake.broadcastRows": "0",
    "spark.paperlake.hotKeyRows": "15",
    "spark.paperlake.bucketRows": "100",
    "spark.paperlake.incrementBytes": "1",
    "spark.paperlake.spreadBytes": "0",
    "spark.paperlake.taskEdges": "200",
}


def start_session(base_dir):
    """Start a small local SparkSession that stores all its files under `base_dir`."""
    session = build_session(
        4,
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


def create_stress_session(spark):
    """Create a separate session with STRESS_SETTINGS, leaving the original session unchanged."""
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


def crash_before(target, method_name, call_no=1):
    """Inject a failure before the given call of a method runs, and assert that it is raised."""
    return _inject_crash(target, method_name, call_no, completes=False)


def crash_after(target, method_name, call_no=1):
    """Inject a failure after the given call of a method completes, and assert that it is raised."""
    return _inject_crash(target, method_name, call_no, completes=True)


@contextmanager
def _inject_crash(target, method_name, call_no, completes):
    original = getattr(target, method_name)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) < call_no:
            return original(*args, **kwargs)
        if completes:
            original(*args, **kwargs)
        raise OSError("planned crash")

    with patch.object(target, method_name, failing_method), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


@contextmanager
def settings(spark, overrides):
    """Temporarily override the session's configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def arrow_to_rows(table):
    """Convert an Arrow table to a list of dicts, with timestamps as naive UTC datetimes."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_rows(df):
    return arrow_to_rows(df.toArrow())


def collect_sorted_column(df, column):
    return sorted(row[column] for row in collect_rows(df.select(column)))


def to_arrow(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow(rows, schema))


def make_papers_df(spark, overrides):
    """Build a DataFrame of stored papers p0, p1, ... from valid records with field overrides."""
    rows = [
        record(paper_id=f"p{index}", **fields) for index, fields in enumerate(overrides)
    ]
    return make_df(spark, rows, SCHEMAS["stored_papers"])


def add_parquet_file(table_dir, rows, schema):
    """Write the rows to a new Parquet file in the table directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), f"{table_dir}/{uuid.uuid4().hex}.parquet")


def load_test_capture(spark, name):
    return CaptureUnderTest(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))


def write_capture(spark, capture_dir, tables):
    """Write a capture with two files per table, so that streams run in two micro-batches."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            add_parquet_file(capture_dir / f"{name}.parquet", part, schema)
    return CaptureUnderTest(spark, str(capture_dir))


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""

    def sort_key(row):
        values = [value for _, value in sorted(row.items())]
        non_float_key = repr(
            [value for value in values if not isinstance(value, float)]
        )
        return non_float_key, [
            round(value, 6) for value in values if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_floats = {
            k: pytest.approx(v, 1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats


@dataclass(frozen=True)
class CaptureUnderTest:
    """Expose a capture's input tables and query results as Python rows."""

    spark: SparkSession
    folder: str
    _outcomes: dict[str, Future] = field(default_factory=dict)

    def arrow(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet")

    def table(self, table_name):
        return arrow_to_rows(self.arrow(table_name))

    def frame(self, query):
        return discover_queries()[query](self.spark, self.folder)

    def result(self, query):
        return arrow_to_rows(self.outcome(query).table)

    def outcome(self, query):
        return (
            self._outcomes[query].result()
            if query in self._outcomes
            else self._run(query)
        )

    def run_all(self):
        """Run all queries concurrently, since a single query on small data leaves most cores idle."""
        with ThreadPoolExecutor(8) as pool:
            self._outcomes.update(
                {query: pool.submit(self._run, query) for query in discover_queries()}
            )

    def _run(self, query):
        df = self.frame(query)
        return SimpleNamespace(frame=df, table=df.toArrow())
