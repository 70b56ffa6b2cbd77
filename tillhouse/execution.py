"""Helpers for Spark actions: caching, concurrent jobs, and moving small data to and from the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import SETTINGS_LOCK, session_settings

T = TypeVar("T")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across several writes, and unpersist on exit.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    # Without this setting, the cache keeps all shuffle partitions and each is written as a small file.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with SETTINGS_LOCK, session_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of {rows.columns}, found more"
        )
    return collected


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the next action on the DataFrame."""
    observation = Observation()
    columns = [F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()]
    return rows.observe(observation, *columns), observation


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation that the optimizer can inspect."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
