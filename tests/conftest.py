"""Shared pytest fixtures: a single Spark session and directories of raw test tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from blotter.plans.warehouse.full_load import build_warehouse
from blotter.plans.warehouse.model import DerivedWarehouse
from blotter.session import get_session
from blotter.sources.feeds import Feeds
from tests.made_up import make_dirty_tables, make_sample_tables, write_tables

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"
)

# These fixtures modify or capture process-wide state, so tests that use them must run serially.
PROCESS_WIDE_FIXTURES = {"monkeypatch", "caplog", "capsys"}


@pytest.fixture(scope="module", autouse=True)
def side_by_side(request, tmp_path_factory):
    """Run a module's Spark tests in a thread pool, as small jobs mostly wait. Results are still reported per test.

    Apart from ``tmp_path``, their fixtures must have module scope or wider.
    """

    def can_run_concurrently(test):
        has_parametrized_fixture = hasattr(
            test, "callspec"
        ) and not test.get_closest_marker("parametrize")
        must_run_serially = (
            has_parametrized_fixture
            or PROCESS_WIDE_FIXTURES.intersection(test.fixturenames)
        )
        return "spark" in test.fixturenames and not must_run_serially

    def resolve_argument(test, name):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in request.session.items:
            if test.module is request.module and can_run_concurrently(test):
                kwargs = {
                    name: resolve_argument(test, name)
                    for name in signature(test.obj).parameters
                }
                test.runtest = pool.submit(test.obj, **kwargs).result


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def messy_warehouse(spark, messy, tmp_path_factory) -> str:
    """Build a warehouse from the dirty tables and return its path. Tests must treat it as read-only."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, messy, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    """Return a factory that derives a warehouse from clean two-borough data and the given feeds or lookup tables."""

    def make_warehouse(**tables) -> DerivedWarehouse:
        return DerivedWarehouse(
            Feeds(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("town"), make_sample_tables(**tables)
                ),
            )
        )

    return make_warehouse
