"""Streaming job that tracks the current state of every shipment."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import SHIPMENTS
from tillhouse.operators.versions import latest_row_expr
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob


class ShipmentState(StreamJob):
    """Keeps each shipment's latest row by precedence, so late updates never overwrite newer state."""

    name = "shipment_state"
    inputs = (SHIPMENTS,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.state = self.home.keyed_table(
            "state",
            "shipment_id string, order_id string, shipment_status string,"
            " expected_delivery_date date, actual_delivery_date date, updated_at timestamp_ntz,"
            " rows_seen bigint, first_batch date, last_batch date",
            SHIPMENTS.key,
        )

    def transform(self, shipments: DataFrame) -> DataFrame:
        return (
            shipments.filter("shipment_id IS NOT NULL")
            .groupBy("shipment_id")
            .agg(
                expr(f"{latest_row_expr(SHIPMENTS.precedence)} AS latest"),
                expr("count(*) AS rows_seen"),
                F.min("batch_date").alias("first_batch"),
                F.max("batch_date").alias("last_batch"),
            )
            .selectExpr("*", "latest.*")
            .selectExpr(*self.state.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, Any]:
        return self.state.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.state.read()


def stream_shipment_state(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream shipments and return each shipment's current state and number of rows received."""
    job = ShipmentState(open_warehouse(spark, warehouse))
    return job.backfill(open_source(spark, source), slices)
