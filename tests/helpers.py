"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse import datasets as d
from tillhouse.jobs import JOBS
from tillhouse.plain_sql import render_job_sql
from tillhouse.storage import RunLog

_ARROW_TYPES = {
    d.TEXT: pa.string(),
    d.INT: pa.int32(),
    d.LONG: pa.int64(),
    d.BOOLEAN: pa.bool_(),
    d.DATE: pa.date32(),
    d.TIMESTAMP: pa.timestamp("us"),
    d.MONEY: pa.decimal128(18, 2),
    d.PERCENT: pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(dataset: d.Dataset, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the dataset's schema; missing fields are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in dataset.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, dataset: d.Dataset, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(dataset, rows), dataset.schema)


def write_tables(output_dir: Path, tables: Mapping[d.Dataset, list[dict]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for dataset, rows in tables.items():
        pq.write_table(
            to_arrow_table(dataset, rows), output_dir / f"{dataset.name}.parquet"
        )
    return str(output_dir)


def read_table(input_dir: str, dataset: d.Dataset) -> list[dict]:
    return pq.read_table(f"{input_dir}/{dataset.name}.parquet").to_pylist()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_row_multiset(result: DataFrame | pa.Table | list[dict]) -> Counter:
    """Return the rows as a multiset of tuples."""
    rows = result if isinstance(result, list) else collect_records(result)
    return Counter(tuple(row.values()) for row in rows)


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def collect_stage_metrics(spark, action) -> list:
    """Run an action and return its stage metrics, including stages from threads it starts."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty(120_000)
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = (stage for stage in sorted(stages) if tracker.getStageInfo(stage))
    return [
        jvm_context.statusStore().lastStageAttempt(stage) for stage in tracked_stages
    ]


def run_sql(input_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_silver_job(dataset: d.Dataset) -> Callable:
    return JOBS[
        "silver_orders" if dataset == d.ORDER_HEADERS else f"silver_{dataset.name}"
    ]


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job: Callable, input_dir: str
) -> None:
    """Assert that columns, types and rows match the job's reference SQL, allowing rounding error in doubles."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, render_job_sql(job))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr([v for v in row if type(v) is not float]),
        )

    extra_rows = sort_rows(to_row_multiset(actual) - to_row_multiset(expected))
    missing_rows = sort_rows(to_row_multiset(expected) - to_row_multiset(actual))
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:5]}, lacking {missing_rows[:5]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(left: object, right: object) -> bool:
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-12) if both_doubles else left == right


@contextmanager
def in_background(
    actions: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Submit the actions to a thread pool and yield their futures by key.

    Small jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_test_params(
    request: pytest.FixtureRequest, fixture: str, *param_names: str
) -> list[tuple]:
    """Return the distinct combinations of the named parameters across selected tests that use the fixture."""
    matching_tests = [
        item for item in request.session.items if fixture in item.fixturenames
    ]
    return list(
        dict.fromkeys(
            tuple(item.callspec.params[name] for name in param_names)
            for item in matching_tests
        )
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(log: RunLog) -> Iterator[None]:
    """Make a load inside the block fail after writing all its tables but before committing."""

    def fail_commit(*args, **kwargs):
        raise SimulatedJobFailure("stopped before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(log, "commit", fail_commit)
        yield
