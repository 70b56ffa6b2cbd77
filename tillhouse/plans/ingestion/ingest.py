"""Ingest a dataset's landed files into a typed table and a quarantine table.

Each job overwrites ``ingested/<dataset>`` and ``quarantine/<dataset>_files``, so reruns are
idempotent, and returns the records from both with their ``reasons``. Records are not deduplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.contracts import files
from tillhouse.contracts.files import Layout
from tillhouse.execution import cached, run_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans.ingestion.records import check_records
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import WarehouseLike, open_warehouse


def ingest(
    spark: SparkSession,
    source: SourceLike,
    layout: Layout,
    warehouse: WarehouseLike = None,
) -> DataFrame:
    """Parse and validate all files for one layout. Quarantined records keep their raw line."""
    source = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    accepted = warehouse.table(f"ingested/{layout.name}")
    quarantine = warehouse.table(f"quarantine/{layout.name}_files")
    lines = source.lines([layout.name])
    with (
        warehouse.log(f"ingest_{layout.name}").step() as log_fields,
        cached(check_records(lines, layout, source)) as records,
    ):
        accepted_metrics, quarantine_metrics = run_concurrently(
            spark,
            partial(
                accepted.write,
                records.filter("reasons = ''").drop("raw_line", "reasons"),
            ),
            partial(quarantine.write, records.filter("reasons <> ''")),
        )
        log_fields.update(
            accepted=accepted_metrics["rows"], quarantined=quarantine_metrics["rows"]
        )
    lineage_columns = [
        "file_id",
        "line_no",
        *(["record_no"] if layout.is_paged else []),
    ]
    stored = union_all(
        [accepted.read().selectExpr("*", "'' AS reasons"), quarantine.read()]
    )
    return stored.selectExpr(*lineage_columns, *layout.types, "reasons")


def ingest_master_data_csv(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Ingest customer and product files into separate tables and report each record's ID and name."""
    warehouse = open_warehouse(spark, warehouse)

    def ingest_and_report(layout: Layout) -> DataFrame:
        id_column, name_column, *_ = layout.types
        return ingest(spark, source, layout, warehouse).selectExpr(
            "file_id",
            "line_no",
            f"'{layout.name}' AS dataset",
            f"{id_column} AS record_id",
            f"{name_column} AS record_name",
            "reasons",
        )

    layouts = (files.CUSTOMER_FILES, files.PRODUCT_FILES)
    return union_all(
        run_concurrently(
            spark, *(partial(ingest_and_report, layout) for layout in layouts)
        )
    )


def ingest_order_lines_csv(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Ingest order line files, validating amounts, codes, and customer and product references."""
    return ingest(spark, source, files.ORDER_FILES, warehouse)


def ingest_payments_json(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Ingest payment files and validate them against orders. Amounts may be JSON numbers or strings."""
    return ingest(spark, source, files.PAYMENT_FILES, warehouse)


def ingest_shipments_csv(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Ingest shipment spreadsheets exported as CSV, normalizing their day-first dates."""
    return ingest(spark, source, files.SHIPMENT_FILES, warehouse)


def ingest_marketing_api(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Ingest the ad platform's API pages, flattened to one row per record and one per failed page."""
    return ingest(spark, source, files.MARKETING_FILES, warehouse)
