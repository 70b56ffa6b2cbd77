"""Compute net revenue from raw order files through the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tillhouse.contracts.files import ORDER_FILES
from tillhouse.datasets import INT, LONG, MONEY_TOTAL, TEXT, Dataset
from tillhouse.execution import cached, run_concurrently
from tillhouse.functions.columns import money_sum
from tillhouse.plans.incremental.upsert import upsert
from tillhouse.plans.ingestion.bronze import BACKFILL_RUNS, Bronze
from tillhouse.plans.ingestion.records import ORIGIN_SCHEMA, check_records
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.sources.lines import repartition_for_parsing
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

# Lineage columns come first so that ties on updated_at resolve to the line delivered last.
ORDER_LINES = Dataset(
    "order_lines",
    {"file_id": LONG, "line_no": INT, "file_name": TEXT, **ORDER_FILES.types},
    key=("order_id", "product_id"),
    version="updated_at",
)


class OrderRevenue:
    """Medallion pipeline for order files. Each layer logs its progress through its upstream input."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.bronze = Bronze(warehouse)
        self.silver = warehouse.keyed_table(
            "silver/order_lines", ORDER_LINES.schema, ORDER_LINES.key
        )
        self.quarantine = warehouse.append_table(
            "quarantine/order_lines",
            f"{ORIGIN_SCHEMA}, raw_line string, reasons string",
        )
        self.gold = warehouse.keyed_table(
            "gold/revenue_by_channel",
            f"order_date date, sales_channel string, order_count bigint, units bigint, revenue {MONEY_TOTAL}",
            ["order_date", "sales_channel"],
        )
        self.silver_log = warehouse.log("silver_order_lines")
        self.gold_log = warehouse.log("gold_revenue_by_channel")
        self.run_log = warehouse.log("order_files_to_revenue")

    def run(self, source: Source, until: date | None = None) -> None:
        """Process order files delivered up to ``until`` through all layers, skipping completed work."""
        with self.run_log.step(stage="bronze") as log_fields:
            bronze_entry = self.bronze.load(
                *source.deliveries([ORDER_FILES.name], until)
            )
            log_fields.update(files=bronze_entry["files"], rows=bronze_entry["lines"])
        with self.run_log.step(stage="silver") as log_fields:
            log_fields.update(self._refine(source, through=bronze_entry["entry_no"]))
        with self.run_log.step(stage="gold") as log_fields:
            log_fields.update(self._aggregate())

    def _refine(self, source: Source, through: int) -> dict[str, Any]:
        pending_loads = self.bronze.lines.loads(
            through + 1, after=self.silver_log.last().get("through", 0)
        )
        if not pending_loads:
            return {"rows": 0}
        load_id = self.silver_log.next_number()
        raw_lines = repartition_for_parsing(
            self.bronze.lines.read_loads(pending_loads), ORDER_FILES.name
        )
        with cached(check_records(raw_lines, ORDER_FILES, source)) as lines:
            upsert_metrics, quarantine_metrics = run_concurrently(
                self.spark,
                partial(
                    upsert,
                    self.silver,
                    load_id,
                    lines.filter("reasons = ''"),
                    ORDER_LINES,
                ),
                partial(self.quarantine.write, load_id, lines.filter("reasons <> ''")),
            )
        counts = {**upsert_metrics, "quarantined": quarantine_metrics["rows"]}
        self.silver_log.commit(load_id, through=through, **counts)
        return {
            "rows": upsert_metrics["inserted"] + upsert_metrics["updated"],
            **counts,
        }

    def _aggregate(self) -> dict[str, Any]:
        """Update gold by subtracting the changed orders' previous totals and adding their current totals."""
        watermark = self.gold_log.last().get("through", 0)
        latest_load_id = self.silver_log.next_number() - 1
        if watermark == latest_load_id:
            return {"rows": 0}
        load_id = self.gold_log.next_number()
        changed_ids = (
            self.silver.changes(*range(watermark + 1, latest_load_id + 1))
            .select("order_id")
            .distinct()
        )
        old, new = (
            self.silver.read(before=as_of + 1, only=changed_ids)
            for as_of in (watermark, latest_load_id)
        )
        metrics = self.gold.add(
            load_id,
            _totals(new, 1).unionByName(_totals(old, -1)),
            delete_if="order_count = 0",
        )
        self.gold_log.commit(load_id, through=latest_load_id, **metrics)
        return metrics


def _totals(lines: DataFrame, sign: int) -> DataFrame:
    net_revenue = expr(
        f"{sign} * (quantity * unit_price - coalesce(discount_amount, 0))"
    )
    return (
        lines.filter("order_status <> 'CANCELLED'")
        .groupBy("order_date", "sales_channel")
        .agg(
            (sign * count_distinct("order_id")).alias("order_count"),
            (sign * F.sum("quantity")).alias("units"),
            money_sum(net_revenue).alias("revenue"),
        )
    )


def order_files_to_revenue(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    runs: Sequence[date | None] = BACKFILL_RUNS,
) -> DataFrame:
    """Aggregate order files into orders, units and revenue net of discounts per day and sales channel.

    Uses the latest valid line for each order and product, unless it is cancelled. The pipeline runs
    once per cutoff date in ``runs``; the result matches a full load however the runs are split.
    """
    source = open_source(spark, source)
    pipeline = OrderRevenue(open_warehouse(spark, warehouse))
    for until in runs:
        pipeline.run(source, until)
    return pipeline.gold.read()
