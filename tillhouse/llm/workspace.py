"""Materialize intermediate tables in the shared checkpoint directory.

A materialized table survives executor loss, so its upstream shuffle files are cleaned up immediately.
An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import session_settings
from tillhouse.storage import scratch_warehouse, shared_folder
from tillhouse.storage.files import Folder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single value can be megabytes. Small row groups and early size checks limit writer and reader memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A directory for the intermediate tables of a single operator run."""

    def __init__(self, path: str):
        self.path = path

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the stored copy."""
        spark = df.sparkSession
        path = f"{self.path}/{uuid.uuid4().hex}"
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted on exit."""
    with Folder(spark, shared_folder(spark)).temporary() as path:
        yield Workspace(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize data that a returned DataFrame depends on and keep it until the application ends."""
    return Workspace(scratch_warehouse(df.sparkSession).root).save(df)
