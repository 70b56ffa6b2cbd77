"""Shared helpers for verification reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.datasets import Dataset
from tillhouse.functions.literals import literal
from tillhouse.operators.metrics import (
    MetricsCollector,
    count_rows_by_key,
    duplicate_rows,
)
from tillhouse.storage import WarehouseLike, open_warehouse


def build_null_checks(dataset: Dataset, qualified: bool = False) -> dict[str, str]:
    """Build a null check per column. ``qualified`` adds the table name, for multi-table reports."""
    prefix = f"{dataset.name}." if qualified else ""
    return {
        f"nulls:{prefix}{column}": f"{column} IS NULL" for column in dataset.columns
    }


def count_duplicates(
    metrics: MetricsCollector, name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Add a duplicate count metric: the number of rows minus the number of distinct keys."""
    metrics.add(
        count_rows_by_key(key_columns, (df, {"copies": "true"})),
        {name: duplicate_rows("copies")},
    )


def publish_report(
    metrics: MetricsCollector,
    name: str,
    warehouse: WarehouseLike,
    **summary_metrics: str,
) -> DataFrame:
    """Write a report, log its summary metrics and return the stored report.

    Summary metrics are derived values other than counts, such as ratios and booleans. Each is a SQL
    template in which ``{metric}`` is replaced with that metric's value.
    """
    report = metrics.result()
    warehouse = open_warehouse(report.sparkSession, warehouse)
    metric_exprs = {
        m: f"max(IF(metric = {literal(m)}, metric_value, NULL))" for m in metrics.names
    }
    summary_exprs = {
        label: template.format_map(metric_exprs)
        for label, template in summary_metrics.items()
    }
    table = warehouse.table(f"verification/{name}")
    warehouse.log(f"verify_{name}").append(**table.write(report, **summary_exprs))
    return table.read()
