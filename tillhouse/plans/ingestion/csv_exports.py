"""Load full-table CSV exports into bronze as strings, then into typed or quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import EXPORTS, Dataset
from tillhouse.execution import run_concurrently
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.plans.ingestion.bronze import batch_id
from tillhouse.sources.csv_tables import read_csv_text, try_cast_expr, cast_errors_expr
from tillhouse.sources.exports import FILE_FINGERPRINT
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

_LINEAGE_SCHEMA = "source_file string, batch_id string, loaded_at timestamp"


class CsvExport:
    """Manages the ``bronze/exports``, ``typed`` and ``quarantine/exports`` tables for one dataset."""

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        self.dataset = dataset
        payload_schema = (
            f"sent struct<{', '.join(f'{name}: string' for name in dataset.columns)}>"
        )
        raw_schema = f"{payload_schema}, raw_record string, {_LINEAGE_SCHEMA}"
        self.bronze = warehouse.append_table(
            f"bronze/exports/{dataset.name}",
            f"{raw_schema}, is_malformed boolean, file_stamp bigint",
        )
        self.typed = warehouse.append_table(
            f"typed/{dataset.name}", f"{dataset.schema}, {_LINEAGE_SCHEMA}"
        )
        self.quarantine = warehouse.append_table(
            f"quarantine/exports/{dataset.name}",
            f"{raw_schema}, outcome string, bad_values string",
        )
        self.log = warehouse.log(f"export_{dataset.name}")

    def load(self, path: str) -> dict[str, Any]:
        """Ingest new or modified export files and log the record count for each outcome."""
        load_id = self.log.next_number()
        spark = self.log.spark
        fields = ", ".join(
            f"nullif({name}, '') AS {name}" for name in self.dataset.columns
        )
        records = read_csv_text(
            spark, path, self.dataset.columns, metadata=True
        ).selectExpr(
            f"struct({fields}) AS sent",
            "raw_record",
            "is_malformed",
            "_metadata.file_path AS source_file",
            f"{FILE_FINGERPRINT} AS file_stamp",
            batch_id(load_id),
            "now() AS loaded_at",
        )
        loaded_files = self.bronze.read(before=load_id).select("file_stamp").distinct()
        record_count = self.bronze.write(
            load_id, join_lookup(records, loaded_files, "file_stamp", "left_anti")
        )["rows"]

        validated = self._judge(self.bronze.read_loads([load_id]))
        invalid = validated.filter("outcome <> 'typed'")
        typed_metrics, quarantine_metrics = run_concurrently(
            spark,
            partial(self.typed.write, load_id, validated.filter("outcome = 'typed'")),
            partial(
                self.quarantine.write,
                load_id,
                invalid,
                malformed="count_if(outcome = 'malformed')",
            ),
        )
        counts = {
            "typed": typed_metrics["rows"],
            "malformed": quarantine_metrics["malformed"],
            "bad_type": quarantine_metrics["rows"] - quarantine_metrics["malformed"],
        }
        if sum(counts.values()) != record_count:
            raise RuntimeError(
                f"the outcomes of {path} do not add up to its {record_count} records"
            )
        return self.log.commit(load_id, records=record_count, **counts)

    def report(self) -> DataFrame:
        id_column = self.dataset.columns[0]
        typed = self.typed.read().selectExpr(
            f"{id_column} AS record_id",
            "'typed' AS outcome",
            "'' AS bad_values",
            "created_at",
            "batch_date",
        )
        quarantined = self.quarantine.read().selectExpr(
            f"sent.{id_column} AS record_id", "outcome", "bad_values"
        )
        return union_all([typed, quarantined]).selectExpr(
            f"'{self.dataset.name}' AS dataset", "*"
        )

    def _judge(self, records: DataFrame) -> DataFrame:
        types = self.dataset.types
        cast_errors = cast_errors_expr({name: f"sent.{name}" for name in types}, types)
        return records.selectExpr(
            "*",
            *(
                f"{try_cast_expr(f'sent.{name}', data_type)} AS {name}"
                for name, data_type in types.items()
            ),
            f"IF(is_malformed, '', {cast_errors}) AS bad_values",
        ).selectExpr(
            "*",
            "CASE WHEN is_malformed THEN 'malformed' WHEN bad_values <> '' THEN 'bad_type' ELSE 'typed' END AS outcome",
        )


def load_csv_exports(
    spark: SparkSession,
    folder: str,
    warehouse: WarehouseLike = None,
    datasets: Sequence[Dataset] = EXPORTS,
) -> DataFrame:
    """Load ``<folder>/<dataset>.csv`` for each dataset and return the ``outcome`` of every stored record.

    A record is ``malformed`` if its field count differs from the header's, ``bad_type`` if a value
    cannot be cast to its declared type, and ``typed`` otherwise. Empty strings are read as null.
    """
    warehouse = open_warehouse(spark, warehouse)
    exports = [CsvExport(warehouse, dataset) for dataset in datasets]
    run_concurrently(
        spark,
        *(
            partial(export.load, f"{folder}/{export.dataset.name}.csv")
            for export in exports
        ),
    )
    return union_all(export.report() for export in exports)
