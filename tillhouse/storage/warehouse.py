"""The warehouse root directory that holds a job's tables and logs."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder
from tillhouse.storage.runlog import RunLog
from tillhouse.storage.tables import AppendTable, KeyedTable, Table


class Warehouse:
    """Provides access to tables and logs by name, such as ``silver/customers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def append_table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema, partition_by, sort_by)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, partition_by)

    def log(self, name: str) -> RunLog:
        return RunLog(self.spark, self.path(f"logs/{name}"))


WarehouseLike = Warehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, warehouse: WarehouseLike = None) -> Warehouse:
    """Open the given warehouse, defaulting to a temporary one for ad hoc runs."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return (
        scratch_warehouse(spark)
        if warehouse is None
        else Warehouse(spark, os.fspath(warehouse))
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by all executors and survives their loss.

    On a cluster it must be configured with ``spark.checkpoint.dir``. The setting is optional only
    in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        checkpoint_dir.rstrip("/")
        if checkpoint_dir
        else Path(tempfile.gettempdir()).as_uri()
    )


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse in the shared checkpoint directory, deleted on application exit."""
    return Warehouse(spark, Folder(spark, shared_folder(spark)).create_temporary())


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared directory and read it back to avoid recomputation."""
    return scratch_warehouse(df.sparkSession).table("staged").save(df)
