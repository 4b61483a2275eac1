"""Shared fixtures: one Spark session for all tests, and the captures used to test queries."""

import pytest

from paperlake import Lake
from paperlake.catalog import discover_queries
from paperlake.workspace import Staged
from tests.samples import make_edge_case_tables
from tests.support import (
    STRESS_SETTINGS,
    load_test_capture,
    settings,
    start_session,
    create_stress_session,
    write_capture,
)


def pytest_addoption(parser):
    parser.addoption(
        "--captures",
        default="sf0.01,awkward",
        help="what queries are checked on: folders of TEST_DATA_DIR, 'awkward' and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "capture" in metafunc.fixturenames:
        capture_names = metafunc.config.getoption("--captures").split(",")
        metafunc.parametrize("capture", capture_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake with its own database."""
    return Lake(spark, str(tmp_path / "the lake"), Lake.scratch(spark).database)


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def sample(spark):
    """The smallest capture in TEST_DATA_DIR."""
    return load_test_capture(spark, "sf0.001")


@pytest.fixture(scope="session")
def capture(request, spark, tmp_path_factory):
    """A capture from TEST_DATA_DIR, or a synthetic one in a session with stress settings."""
    if request.param in ("awkward", "empty"):
        tables = make_edge_case_tables() if request.param == "awkward" else {}
        capture = write_capture(
            create_stress_session(spark), tmp_path_factory.mktemp("capture"), tables
        )
    else:
        capture = load_test_capture(spark, request.param)
    capture_test_count = sum(
        "capture" in test.fixturenames for test in request.session.items
    )
    if capture_test_count >= len(discover_queries()):
        capture.run_all()
    return capture


@pytest.fixture
def stages(monkeypatch):
    """Record every `Staged` instance created during the test."""
    instances, original_init = [], Staged.__init__

    def recording_init(self, *args, **metrics):
        original_init(self, *args, **metrics)
        instances.append(self)

    monkeypatch.setattr(Staged, "__init__", recording_init)
    return instances
