"""Test the staging location and cleanup of intermediate results."""

from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from paperlake.ingest.run import DEFAULT_PHRASE, RunRequest, ingest
from paperlake.settings import temporarily
from paperlake.sources.capture import Capture
from paperlake.streaming.validation import validate_pages
from paperlake.workspace import (
    Staged,
    stage_and_clean_up,
    materialize,
    get_shared_folder,
    stage_scope,
)
from tests.support import settings


def list_staging_dirs(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("staged-*"))


def test_cluster_requires_checkpoint_dir():
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_stage_scope_cleans_up_only_its_own_staging_dirs_on_error(spark):
    with Staged(spark.range(3)) as outer_staged:
        dirs_before = list_staging_dirs(spark)
        with pytest.raises(KeyError), stage_scope():
            assert materialize(spark.range(5)).count() == 5
            assert list_staging_dirs(spark) > dirs_before
            raise KeyError
        assert list_staging_dirs(spark) == dirs_before
        assert outer_staged.rows.count() == outer_staged.row_count == 3
    assert list_staging_dirs(spark) < dirs_before


def test_recurring_jobs_clean_up_staging_dirs(spark, lake, sample):
    capture = Capture(spark, sample.folder)
    dirs_before = list_staging_dirs(spark)
    request = RunRequest(
        DEFAULT_PHRASE, datetime(2024, 3, 1), 10, max_rejection_rate=1.0
    )
    ingest(lake, capture.read("feed_records"), request)
    validate_pages(lake, capture.stream("feed_pages"))
    assert list_staging_dirs(spark) == dirs_before


def test_stage_and_clean_up_keeps_result_and_removes_intermediates(spark):
    dirs_before = list_staging_dirs(spark)
    with stage_scope():
        result = stage_and_clean_up(
            spark, lambda: materialize(spark.range(10)).filter("id < 3")
        )
        assert (result.rows.count(), len(list_staging_dirs(spark) - dirs_before)) == (
            3,
            1,
        )
    assert list_staging_dirs(spark) == dirs_before


def test_temporary_config_is_reference_counted_and_respects_user_value(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as outer_stack:
        with temporarily(spark, conf_key, "2"):
            outer_stack.enter_context(temporarily(spark, conf_key, "2"))
        assert spark.conf.get(conf_key) == "2"
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "7"}), temporarily(spark, conf_key, "2"):
        assert spark.conf.get(conf_key) == "7"
