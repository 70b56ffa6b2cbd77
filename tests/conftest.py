"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import inspect
import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests import hostile, shop
from tests.helpers import in_background, get_selected_test_params, write_tables
from tillhouse.datasets import ALL_DATASETS
from tillhouse.operators.ordered import MIN_CHUNK_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.storage import Warehouse

# The tests run thousands of tiny queries. These settings reduce per-query overhead without changing query plans.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.checksum.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        **TEST_SPARK_CONF,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose code that assumes UTC.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of small tables with realistic data quality issues."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Directory of tables large enough to show approximation error and to train models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Directory with a few rows per table; see :mod:`tests.shop`."""
    return write_tables(tmp_path_factory.mktemp("shop"), shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which all tables are empty except the lookup tables."""
    tables = {dataset: [] for dataset in ALL_DATASETS} | hostile.LOOKUP_TABLES
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def folder(request, tables: str) -> str:
    """Resolve the input directory fixture named by the test's ``tables`` parameter."""
    return request.getfixturevalue(tables)


@pytest.fixture
def result(pending_results, job, tables: str) -> pa.Table:
    """Wait for and return the output of the test's ``job`` on the directory named by ``tables``."""
    return pending_results[job, tables].result()


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, spark):
    """Run ``background`` tests and the jobs needed by ``result`` concurrently with the other tests."""

    def resolve_test_args(test: pytest.Function) -> dict:
        provided = {
            "spark": spark.newSession(),
            **(test.callspec.params if hasattr(test, "callspec") else {}),
        }
        param_names = inspect.signature(test.function).parameters
        return {
            name: provided[name] if name in provided else request.getfixturevalue(name)
            for name in param_names
        }

    def run_job(job, input_dir: str, use_small_chunks: bool) -> pa.Table:
        session = spark.newSession()
        if use_small_chunks:
            session.conf.set(MIN_CHUNK_ROWS_SETTING, "16")
        return job(session, input_dir).toArrow()

    job_actions = {
        (job, tables): partial(
            run_job,
            job,
            request.getfixturevalue(tables),
            use_small_chunks=tables == "hostile_dir",
        )
        for job, tables in get_selected_test_params(request, "result", "job", "tables")
    }
    background_tests = (
        test for test in request.session.items if test.get_closest_marker("background")
    )
    test_actions = {
        test.nodeid: partial(test.function, **resolve_test_args(test))
        for test in background_tests
    }
    with in_background(test_actions | job_actions) as futures:
        yield futures


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Move tests that only wait on a background thread to the end of the run."""
    items.sort(
        key=lambda test: "result" in test.fixturenames
        or bool(test.get_closest_marker("background"))
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report a ``background`` test's outcome from its future instead of running it again."""
    if not pyfuncitem.get_closest_marker("background"):
        return None
    pyfuncitem.funcargs["pending_results"][pyfuncitem.nodeid].result()
    return True
