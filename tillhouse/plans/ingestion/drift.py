"""Detect schema drift in source files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.contracts.files import DRIFT_POLICY, LAYOUTS, Format, Layout
from tillhouse.datasets import INT, MONEY
from tillhouse.functions.literals import to_sql_array, literal, to_sql_map
from tillhouse.functions.parsing import (
    NUMBER_TAG,
    STRING_TAG,
    cell_named,
    complete_object,
    csv_fields,
    parse_json_line,
    tag_json_values,
)
from tillhouse.functions.predicates import matches
from tillhouse.operators.joins import union_all
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.lines import (
    HAS_ENCODING_ERRORS,
    explode_data_lines,
    split_into_lines,
    rebalance_lines,
)
from tillhouse.storage import WarehouseLike, open_warehouse


def schema_drift_csv(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    layouts: Sequence[Layout] = LAYOUTS,
    policy: Mapping[str, str] = DRIFT_POLICY,
) -> DataFrame:
    """Report each difference between a CSV file and its layout, with the ``outcome`` set by ``policy``.

    A column is flagged as ``added``, ``missing_required``, ``missing_optional`` or, for an ID column
    containing only unprefixed numbers, ``retyped``. A file with a different column order is
    ``reordered``. Files with encoding errors or no header are left to the delivery audit. The
    result is saved to ``quality/schema_drift_csv``.
    """
    layouts = [layout for layout in layouts if layout.format is Format.CSV]
    files = _read_source_files(spark, source, layouts).filter(
        f"NOT {HAS_ENCODING_ERRORS}"
    )
    changes = _detect_header_drift(files, layouts).unionByName(
        _find_unprefixed_ids(files, layouts)
    )
    result = changes.selectExpr(
        "file_id",
        "name AS column_name",
        "change_kind",
        "dataset",
        _outcome_expr(policy),
    )
    return (
        open_warehouse(spark, warehouse).table("quality/schema_drift_csv").save(result)
    )


def schema_drift_json(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    layouts: Sequence[Layout] = LAYOUTS,
    policy: Mapping[str, str] = DRIFT_POLICY,
) -> DataFrame:
    """Report ``added``, ``missing`` and ``retyped`` JSON fields, with record counts per file.

    A non-null field is retyped if its JSON type differs from the layout's: number for numeric
    fields, string for all others. The result is saved to ``quality/schema_drift_json``.
    """
    layouts = [layout for layout in layouts if layout.format is not Format.CSV]
    lines = open_source(spark, source).lines([layout.name for layout in layouts])
    result = (
        union_all(
            _detect_record_drift(_parse_json_records(lines, layout), layout)
            for layout in layouts
        )
        .groupBy("file_id", col("name").alias("field_name"), "change_kind", "dataset")
        .agg(expr("count(*) AS record_count"))
        .selectExpr("*", _outcome_expr(policy))
    )
    return (
        open_warehouse(spark, warehouse).table("quality/schema_drift_json").save(result)
    )


def _read_source_files(
    spark: SparkSession, source: SourceLike, layouts: Sequence[Layout]
) -> DataFrame:
    return open_source(spark, source).files([layout.name for layout in layouts])


def _outcome_expr(policy: Mapping[str, str]) -> str:
    return f"coalesce(try_element_at({to_sql_map(policy)}, change_kind), 'quarantine') AS outcome"


def _names_by_dataset_expr(names_by_dataset: Mapping[str, Sequence[str]]) -> str:
    """Build a SQL expression that returns the array of column names for the row's dataset."""
    cases = " ".join(
        f"WHEN '{dataset}' THEN {to_sql_array(names)}"
        for dataset, names in names_by_dataset.items()
    )
    return f"CASE dataset {cases} END"


def _explode_changes(df: DataFrame, **names_by_kind: str) -> DataFrame:
    """Explode each SQL array into one row per name, labelled with its ``change_kind``."""
    map_entries = ", ".join(
        f"'{kind}', {names}" for kind, names in names_by_kind.items()
    )
    changes_by_kind = df.selectExpr(
        "file_id", "dataset", f"explode(map({map_entries})) AS (change_kind, changed)"
    )
    return changes_by_kind.selectExpr(
        "file_id", "dataset", "change_kind", "explode(changed) AS name"
    )


def _detect_header_drift(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    headers = (
        split_into_lines(files)
        .selectExpr("file_id", "dataset", "nullif(header_line, '') AS header_line")
        .selectExpr(
            "*",
            f"{csv_fields('header_line')} AS names",
            f"{_names_by_dataset_expr({layout.name: list(layout.types) for layout in layouts})} AS expected",
            f"{_names_by_dataset_expr({layout.name: layout.required for layout in layouts})} AS required",
        )
    )
    is_reordered = (
        "array_intersect(names, expected) <> array_intersect(expected, names)"
    )
    return _explode_changes(
        headers,
        added="array_except(names, expected)",
        missing_required="array_except(required, names)",
        missing_optional="array_except(array_except(expected, required), names)",
        reordered=f"IF({is_reordered}, array('*'), NULL)",
    )


def _find_unprefixed_ids(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    id_columns = {
        layout.name: [name for name in layout.types if name.endswith("_id")]
        for layout in layouts
    }
    value_expr = cell_named("name")
    return (
        rebalance_lines(explode_data_lines(files))
        .selectExpr(
            "*",
            f"{csv_fields('header_line')} AS names",
            f"{csv_fields('raw_line')} AS cells",
        )
        .selectExpr(
            "*",
            f"explode(IF(size(cells) = size(names), {_names_by_dataset_expr(id_columns)}, NULL)) AS name",
        )
        .groupBy("file_id", "dataset", "name")
        .agg(expr(f"bool_and({matches(value_expr, '[0-9]+')}) AS bare_numbers"))
        .filter("bare_numbers")
        .selectExpr("file_id", "dataset", "'retyped' AS change_kind", "name")
    )


def _parse_json_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each ``record`` into a map of values tagged with their JSON types, or null for a non-object."""
    is_paged = layout.format is Format.JSON_PAGES
    parse_expr = parse_json_line(
        tag_json_values("raw_line"), {"data": "array<string>"} if is_paged else None
    )
    objects = (
        lines.filter(f"dataset = '{layout.name}'")
        .selectExpr("file_id", "dataset", f"{parse_expr} AS parsed")
        .selectExpr("file_id", "dataset", f"{complete_object('parsed')} AS record")
    )
    if not is_paged:
        return objects
    elements = objects.selectExpr(
        "file_id", "dataset", "explode(record.data) AS element"
    )
    return elements.selectExpr(
        "*", "from_json(element, 'map<string, string>') AS record"
    )


def _detect_record_drift(records: DataFrame, layout: Layout) -> DataFrame:
    # Reverse the entries so duplicate keys resolve to their last value, matching the record reader.
    fields = records.selectExpr(
        "*",
        "reverse(map_keys(record)) AS names",
        "reverse(map_values(record)) AS cells",
    )
    type_checks = []
    for name, data_type in layout.types.items():
        expected_tag = NUMBER_TAG if data_type in (INT, MONEY) else STRING_TAG
        type_checks.append(
            f"IF(NOT startswith({cell_named(literal(name))}, '{expected_tag}'), '{name}', NULL)"
        )
    return _explode_changes(
        fields,
        added=f"array_except(names, {to_sql_array(layout.types)})",
        missing=f"array_except({to_sql_array(layout.types)}, names)",
        retyped=f"array_compact(array({', '.join(type_checks)}))",
    )
