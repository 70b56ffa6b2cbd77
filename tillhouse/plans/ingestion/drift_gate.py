"""Enforce the schema drift policy on load and release quarantined records once their contract allows them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.contracts.files import (
    ID_FORMATS,
    LAYOUTS,
    LAYOUTS_WITH_REMARKS,
    Layout,
    RecordPolicy,
)
from tillhouse.execution import cached, run_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans.ingestion.bronze import Bronze
from tillhouse.plans.ingestion.records import (
    HELD_SCHEMA,
    IS_ADMITTED,
    ORIGIN_SCHEMA,
    held_lines,
    read_records,
)
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.lines import repartition_for_parsing
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

_OUTCOME_SCHEMA = "first_outcome string, outcome string"


class SchemaDriftValidator:
    """Routes a dataset's records to ``drift/admitted`` or ``drift/held`` based on one layout version.

    Data written under an earlier version is read with nulls for any fields added since.
    """

    def __init__(self, warehouse: Warehouse, layout: Layout, policy: RecordPolicy):
        self.layout, self.policy = layout, policy
        self.admitted = warehouse.append_table(
            f"drift/admitted/{layout.name}",
            f"{ORIGIN_SCHEMA}, {_OUTCOME_SCHEMA}, {layout.schema}",
        )
        id_schema = "".join(
            f", {name} string" for name in ID_FORMATS if name in layout.types
        )
        self.held = warehouse.keyed_table(
            f"drift/held/{layout.name}",
            f"{HELD_SCHEMA}, {_OUTCOME_SCHEMA}{id_schema}",
            ["file_id", "line_no", "record_no"],
        )
        self.log = warehouse.log(f"drift_{layout.name}")
        self._terms = {
            "fields": dict(layout.types),
            "optional": list(layout.optional),
            "policy": repr(policy),
        }

    def admit(self, bronze: Bronze) -> None:
        """Validate and route the lines loaded into bronze since the last call."""
        latest_load_id = bronze.log.next_number() - 1
        if pending_loads := bronze.lines.loads(
            latest_load_id + 1, after=self.log.last().get("through", 0)
        ):
            lines = bronze.lines.read_loads(pending_loads)
            records = read_records(
                repartition_for_parsing(lines, self.layout.name),
                self.layout,
                self.policy,
            )
            records = records.selectExpr("*", "outcome AS first_outcome")
            self._store(
                records,
                self.held.read(before=1),
                action="admit",
                through=latest_load_id,
            )

    def release(self) -> None:
        """If the layout or policy has changed, revalidate quarantined records and log the contract update."""
        last_entry = self.log.last()
        if last_entry and last_entry["terms"] != self._terms:
            quarantined = self.held.read(before=last_entry["entry_no"] + 1)
            lines = held_lines(quarantined, self.layout, "first_outcome")
            added_fields = [
                name
                for name in self.layout.types
                if name not in last_entry["terms"]["fields"]
            ]
            records = read_records(
                repartition_for_parsing(lines, self.layout.name),
                self.layout,
                self.policy,
            )
            self._store(
                records,
                quarantined,
                action="contract_update",
                added_fields=added_fields,
                through=last_entry["through"],
            )

    def decisions(self) -> DataFrame:
        id_exprs = (
            name if name in self.layout.types else f"string(NULL) AS {name}"
            for name in ID_FORMATS
        )
        return union_all([self.admitted.read(), self.held.read()]).selectExpr(
            "file_id",
            "line_no",
            "record_no" if self.layout.is_paged else "1 AS record_no",
            f"'{self.layout.name}' AS dataset",
            "first_outcome",
            "outcome",
            *id_exprs,
        )

    def _store(
        self, records: DataFrame, rows_to_replace: DataFrame, **log_fields: Any
    ) -> None:
        load_id = self.log.next_number()
        with cached(records):
            admitted_metrics, _ = run_concurrently(
                records.sparkSession,
                partial(self.admitted.write, load_id, records.filter(IS_ADMITTED)),
                partial(
                    self.held.replace,
                    load_id,
                    rows_to_replace,
                    records.filter(f"NOT {IS_ADMITTED}"),
                ),
            )
        self.log.commit(
            load_id, **log_fields, terms=self._terms, admitted=admitted_metrics["rows"]
        )


def enforce_drift_policy(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    layouts: Sequence[Layout] = LAYOUTS,
    updated_layouts: Sequence[Layout] = LAYOUTS_WITH_REMARKS,
    policy: RecordPolicy = RecordPolicy(),
) -> DataFrame:
    """Load all files using ``layouts``, then release quarantined records that ``updated_layouts`` allow.

    Returns each record's ``first_outcome``, its ``outcome`` after the update, and its stored IDs.
    See :class:`RecordPolicy` for the outcomes.
    """
    warehouse = open_warehouse(spark, warehouse)
    bronze = Bronze(warehouse)
    bronze.load(
        *open_source(spark, source).deliveries([layout.name for layout in layouts])
    )
    updated_by_name = {layout.name: layout for layout in updated_layouts}

    def apply_policy(layout: Layout) -> DataFrame:
        SchemaDriftValidator(warehouse, layout, policy).admit(bronze)
        updated_validator = SchemaDriftValidator(
            warehouse, updated_by_name.get(layout.name, layout), policy
        )
        updated_validator.release()
        return updated_validator.decisions()

    return union_all(
        run_concurrently(spark, *(partial(apply_policy, layout) for layout in layouts))
    )
