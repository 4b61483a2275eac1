"""Test with synthetic pages that Arrow batches stay small regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paperlake.ingest import pages
from paperlake.sources.capture import Capture
from tests.samples import make_page_body, record
from tests.support import write_capture

PAGE_COUNT = 200


@pytest.fixture
def bulky(spark, tmp_path, monkeypatch):
    """Return a capture with 20 MB of pages, and patch Arrow UDFs to fail on batches over 2 MB."""
    original_arrow_udf = arrow_udf

    def size_limited_udf(return_type):
        def decorator(parse):
            def wrapper(bodies: pa.Array) -> pa.Array:
                if bodies.nbytes > 2 * 2**20:
                    raise ValueError(f"a batch of {bodies.nbytes} bytes")
                return parse(bodies)

            return original_arrow_udf(return_type)(wrapper)

        return decorator

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    body = make_page_body([record(summary="word " * 20_000)])
    rows = [
        {"page_no": page_no, "run_no": 1, "body": body} for page_no in range(PAGE_COUNT)
    ]
    return write_capture(spark, tmp_path / "capture", {"feed_pages": rows})


def test_pages_are_ingested_in_small_batches(spark, lake, bulky):
    records_df = pages.take_in_pages(
        lake, Capture(spark, bulky.folder).read("feed_pages")
    )
    assert records_df.count() == PAGE_COUNT
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_pages_are_audited_in_small_batches(bulky):
    assert [row["status"] for row in bulky.result("feed_page_audit")] == [
        "ok"
    ] * PAGE_COUNT


def test_pages_are_parsed_in_small_batches(bulky):
    assert bulky.frame("feed_page_parse").count() == PAGE_COUNT
