"""Jobs that write a dirty copy of an export, for testing data quality checks against known defects.

``faults`` selects what is injected: None for the standard list, a mapping from standard fault
names to rates, or a list of :class:`Fault`. Pass the source folder as ``warehouse`` to write
each copy next to its source. Source data is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import datasets as d
from tillhouse.execution import observe_metrics, run_concurrently, create_literal_df
from tillhouse.functions.literals import literal
from tillhouse.plans.faults.catalog import FaultConfig, resolve_faults
from tillhouse.plans.faults.injector import DEFAULT_SEED, Fault, inject_faults
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.csv_tables import (
    read_csv_header,
    read_csv,
    read_csv_text,
    write_csv,
)
from tillhouse.storage import WarehouseLike, open_warehouse
from tillhouse.storage.files import Folder


def write_dirty_copy(
    spark: SparkSession,
    source: SourceLike,
    dataset: d.Dataset,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return ``<table>_dirty.parquet``, and log the number of rows affected by each fault.

    The ``is_copy`` and ``faults`` columns record what was injected into each row.
    """
    source = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    faults = resolve_faults(dataset, source, faults)
    table = warehouse.table(f"{dataset.name}_dirty.parquet")
    with warehouse.log("fault_injection").step(
        dataset=dataset.name, seed=seed
    ) as metrics:
        dirty_df = inject_faults(source.read(dataset), faults, seed)
        metrics.update(table.write(dirty_df, **_fault_count_exprs(faults)))
    return table.read()


def inject_all_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: Mapping[str, FaultConfig] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export all eight tables as ``csv/<table>.csv`` and write ``<table>_dirty.csv`` next to each.

    Like a real export, the dirty files have only the source columns and no fault labels. Returns
    one row per table with both files' row counts and the dirty file's column count, as read back.
    ``faults`` maps table names to fault configurations.
    """
    source, warehouse = open_source(spark, source), open_warehouse(spark, warehouse)
    log = warehouse.log("fault_injection")

    def write_clean_and_dirty_csv(dataset: d.Dataset) -> tuple[str, int, int, int]:
        selected = resolve_faults(dataset, source, (faults or {}).get(dataset.name))
        clean_path = warehouse.path(f"csv/{dataset.name}.csv")
        dirty_path = warehouse.path(f"csv/{dataset.name}_dirty.csv")
        with log.step(dataset=dataset.name, seed=seed) as metrics:
            _export_csv(source.read(dataset), clean_path)
            clean_df = read_csv(spark, clean_path, dataset).select(*dataset.columns)
            dirty_df, observation = observe_metrics(
                inject_faults(clean_df, selected, seed), **_fault_count_exprs(selected)
            )
            write_csv(
                _format_timestamps(dirty_df.selectExpr(*dataset.columns)), dirty_path
            )
            metrics.update(observation.get)
        dirty_count = read_csv_text(spark, dirty_path).count()
        return (
            dataset.name,
            clean_df.count(),
            dirty_count,
            len(read_csv_header(spark, dirty_path)),
        )

    counts = run_concurrently(
        spark, *(partial(write_clean_and_dirty_csv, dataset) for dataset in d.EXPORTS)
    )
    schema = "dataset string, source_rows bigint, dirty_rows bigint, column_count int"
    return create_literal_df(spark, counts, schema)


def _export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as CSV, unless it was read from that path."""
    if not any(map(Folder(df.sparkSession, path).holds, df.inputFiles()[:1])):
        write_csv(_format_timestamps(df), path)


def _format_timestamps(df: DataFrame) -> DataFrame:
    """Cast timestamps to strings that round-trip exactly, without trailing zeros in fractional seconds."""
    return df.withColumns(
        {
            name: df[name].cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def _fault_count_exprs(faults: Sequence[Fault]) -> dict[str, str]:
    """Build SQL aggregates for the total row count and the rows affected by each fault.

    A duplicate lists inherited faults before the fault that created it; inherited faults are not counted.
    """
    duplicate_fault_names = [fault.name for fault in faults if not fault.changes]
    count_exprs = {"rows": "count(*)"}
    for fault in faults:
        position = f"find_in_set({literal(fault.name)}, faults)"
        not_inherited = [
            f"{position} >= find_in_set({literal(name)}, faults)"
            for name in duplicate_fault_names
        ]
        count_exprs[fault.name] = (
            f"count_if({' AND '.join([f'{position} > 0', *not_inherited])})"
        )
    return count_exprs


def inject_customer_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write customers with null and malformed emails, invalid phones, duplicates and reversed timestamps."""
    return write_dirty_copy(spark, source, d.CUSTOMERS, warehouse, faults, seed)


def inject_product_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write products with null prices, invalid discounts and statuses, mismatched subcategories and duplicates."""
    return write_dirty_copy(spark, source, d.PRODUCTS, warehouse, faults, seed)


def inject_order_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write orders with null customer IDs, duplicates, invalid statuses and totals, and reversed timestamps."""
    return write_dirty_copy(spark, source, d.ORDER_HEADERS, warehouse, faults, seed)


def inject_order_item_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write order lines with unknown product and order IDs, invalid quantities, incorrect totals and duplicates."""
    return write_dirty_copy(spark, source, d.ORDER_ITEMS, warehouse, faults, seed)


def inject_payment_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write payments with unknown order IDs, underpayments, invalid statuses, duplicates and null methods."""
    return write_dirty_copy(spark, source, d.PAYMENTS, warehouse, faults, seed)


def inject_shipment_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write shipments with unknown order IDs, out-of-order or null dates and invalid statuses; no duplicates."""
    return write_dirty_copy(spark, source, d.SHIPMENTS, warehouse, faults, seed).drop(
        "is_copy"
    )


def inject_campaign_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write campaigns with swapped dates, non-positive budgets, invalid statuses and duplicates."""
    return write_dirty_copy(spark, source, d.CAMPAIGNS, warehouse, faults, seed)


def inject_campaign_customer_faults(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    faults: FaultConfig = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write campaign-customer pairs with unknown IDs, duplicates and invalid conversion dates."""
    return write_dirty_copy(
        spark, source, d.CAMPAIGN_CUSTOMERS, warehouse, faults, seed
    )
