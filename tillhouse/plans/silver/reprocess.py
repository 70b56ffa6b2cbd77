"""Report the impact of a contract change on silver rows, then reprocess them under the new contract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.contracts import exports as contracts
from tillhouse.contracts.exports import Contract
from tillhouse.datasets import MONEY_TOTAL, ORDER_ITEMS, Dataset
from tillhouse.execution import cached, run_concurrently
from tillhouse.operators.versions import get_latest_rows
from tillhouse.plans.ingestion.bronze import BronzeTable
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse


def reprocess_contract_change(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    old: Contract = contracts.ORDER_ITEMS,
    new: Contract = contracts.ORDER_ITEMS_RECALCULATED,
) -> DataFrame:
    """Reprocess order lines under a new contract and return the silver rows added, removed or replaced.

    Both contract versions validate all bronze rows, so a previously quarantined or superseded row may
    now be kept. ``total_change`` sums to the difference between the silver totals. The impact report is
    written before the new tables, each version's tables have their own directory, and the latest log
    entry records the active version.
    """
    source = open_source(spark, source)
    store = Warehouse(spark, open_warehouse(spark, warehouse).path("contract_versions"))
    bronze = BronzeTable(store, ORDER_ITEMS)
    load_log = store.log("bronze")
    version_log = store.log("versions")
    load_id = load_log.next_number()
    load_log.commit(
        load_id, **bronze.catch_up(load_id, source, load_log.last().get("stamps", {}))
    )
    bronze_df = bronze.rows.read()

    with cached(old.check(bronze_df, source)) as old_checked:
        old_silver = _publish(
            store, old, old_checked, _get_latest_valid_rows(old_checked, old)
        )
    with cached(new.check(bronze_df, source)) as new_checked, cached(
        _get_latest_valid_rows(new_checked, new)
    ) as new_silver:
        report = store.table(f"impact/{old.version}_to_{new.version}").save(
            _diff_snapshots(old_silver, new_silver, new.dataset)
        )
        _publish(store, new, new_checked, new_silver)
    version_log.append(
        replaces=old.version, version=new.version, differences=old.differences(new)
    )
    return report


def _get_latest_valid_rows(checked_df: DataFrame, contract: Contract) -> DataFrame:
    return get_latest_rows(checked_df.filter("reasons = ''"), contract.dataset)


def _publish(
    warehouse: Warehouse,
    contract: Contract,
    checked_df: DataFrame,
    silver_df: DataFrame,
) -> DataFrame:
    version_path = f"{contract.dataset.name}/version={contract.version}"
    saved_df, _ = run_concurrently(
        warehouse.spark,
        partial(warehouse.table(f"silver/{version_path}").save, silver_df),
        partial(
            warehouse.table(f"quarantine/{version_path}").save,
            checked_df.filter("reasons <> ''"),
        ),
    )
    return saved_df


def _diff_snapshots(before: DataFrame, after: DataFrame, dataset: Dataset) -> DataFrame:
    content = f"struct({', '.join(dataset.content)})"
    old = before.selectExpr(*dataset.key, f"{content} AS old")
    new = after.selectExpr(*dataset.key, f"{content} AS new")
    total_change = "coalesce(new.total_price, 0) - coalesce(old.total_price, 0)"
    return (
        old.join(new, list(dataset.key), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *dataset.key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind",
            "old.order_item_id AS old_item_id",
            "old.total_price AS old_total",
            "new.order_item_id AS new_item_id",
            "new.total_price AS new_total",
            f"CAST({total_change} AS {MONEY_TOTAL}) AS total_change",
        )
    )
