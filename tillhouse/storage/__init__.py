"""Parquet tables and run logs for job output, on any file system that Spark supports."""

from tillhouse.storage.runlog import RunLog
from tillhouse.storage.tables import AppendTable, KeyedTable, Table
from tillhouse.storage.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    scratch_warehouse,
    shared_folder,
    stage,
)

__all__ = [
    "AppendTable",
    "KeyedTable",
    "RunLog",
    "Table",
    "Warehouse",
    "WarehouseLike",
    "open_warehouse",
    "scratch_warehouse",
    "shared_folder",
    "stage",
]
