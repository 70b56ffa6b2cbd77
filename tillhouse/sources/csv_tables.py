"""Read and write tables as CSV with a header, using options that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct, to_csv

from tillhouse.datasets import TEXT, Dataset

_MALFORMED_COLUMN = "_malformed_record"

_DIALECT = {"header": "true", "escape": '"'}

_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Validating the field count requires parsing every field, regardless of the columns selected.
    "columnPruning": "false",
    # Fail on a header mismatch between files instead of silently misaligning columns.
    "enforceSchema": "false",
    # An unquoted empty field is always null. Using a Unicode noncharacter as the null marker stops
    # Spark from also converting the quoted empty string "" to null.
    "nullValue": "\uffff",
}

_FIELD_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
# Matches lines with no unclosed or stray quote. Excludes whitespace-only lines, which single-line mode would drop.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?:\r?|(?![\x00-\x20]*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?)\z"
)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame to a CSV folder, overwriting existing output by default."""
    df.write.options(**_WRITE_OPTIONS).csv(path, mode=mode)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def _read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all records with ``_metadata``. A file is split across tasks if every line is a complete record."""

    def read(multi_line: bool) -> DataFrame:
        reader = spark.read.options(**_READ_OPTIONS).option("multiLine", multi_line)
        return reader.csv(
            path, schema, columnNameOfCorruptRecord=_MALFORMED_COLUMN
        ).select("*", "_metadata")

    file_path = col("_metadata.file_path")
    incomplete_lines = spark.read.text(path, lineSep="\n").filter(
        ~col("value").rlike(_COMPLETE_RECORD_PATTERN)
    )
    unsplittable = [
        name for (name,) in incomplete_lines.select(file_path).distinct().collect()
    ]
    if not unsplittable:
        return read(False)
    return (
        read(False)
        .filter(~file_path.isin(unsplittable))
        .unionByName(read(True).filter(file_path.isin(unsplittable)))
    )


def read_csv_text(
    spark: SparkSession, path: str, required: Sequence[str] = (), metadata: bool = False
) -> DataFrame:
    """Read a CSV file or folder as string columns named from the header.

    ``raw_record`` holds the full record as a CSV string. ``is_malformed`` flags records whose field
    count differs from the header's. ``metadata`` adds Spark's ``_metadata`` column.
    """
    header = read_csv_header(spark, path)
    if missing_columns := [name for name in required if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    fields = [f"`{name.replace('`', '``')}`" for name in header]
    schema = ", ".join(f"{name} string" for name in [*fields, _MALFORMED_COLUMN])
    df = _read_records(spark, path, schema)
    raw_record = coalesce(
        _MALFORMED_COLUMN, to_csv(struct(*fields), _WRITE_OPTIONS | {"header": "false"})
    )
    metadata_columns = ["_metadata"] if metadata else []
    return df.select(
        *fields,
        raw_record.alias("raw_record"),
        isnotnull(_MALFORMED_COLUMN).alias("is_malformed"),
        *metadata_columns,
    )


def try_cast_expr(expr: str, data_type: str) -> str:
    return f"try_cast({expr} AS {data_type})"


def cast_errors_expr(column_exprs: Mapping[str, str], types: Mapping[str, str]) -> str:
    """Build SQL that lists, as ``column=value``, the non-empty strings that fail to cast to their column's type."""
    error_exprs = [
        f"IF({expr} <> '' AND {try_cast_expr(expr, types[name])} IS NULL, '{name}=' || {expr}, NULL)"
        for name, expr in column_exprs.items()
        if types[name] != TEXT
    ]
    return f"concat_ws(',', {', '.join(error_exprs)})"


def read_csv(
    spark: SparkSession, path: str, dataset: Dataset, metadata: bool = False
) -> DataFrame:
    """Read a CSV file or folder using the dataset's declared schema, without inference.

    Columns are matched by header name. Values that fail to cast become null. ``read_fault`` is
    ``bad_type`` for a failed cast or ``malformed`` for a wrong field count; ``raw_record`` keeps the
    raw text. A missing ``batch_date`` defaults to the file's modification date.
    """
    raw_df = read_csv_text(spark, path, dataset.content, metadata=True)
    source_columns = {name: name for name in dataset.columns if name in raw_df.columns}
    cast_exprs = {
        name: try_cast_expr(source_columns.get(name, "NULL"), data_type)
        for name, data_type in dataset.types.items()
    }
    if "batch_date" in cast_exprs:
        cast_exprs["batch_date"] = (
            f"coalesce({cast_exprs['batch_date']}, date(_metadata.file_modification_time))"
        )
    cast_errors = cast_errors_expr(source_columns, dataset.types)
    fault_expr = f"CASE WHEN is_malformed THEN 'malformed' WHEN {cast_errors} <> '' THEN 'bad_type' END"
    metadata_columns = ["_metadata"] if metadata else []
    return raw_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"{fault_expr} AS read_fault",
        "raw_record",
        *metadata_columns,
    )
