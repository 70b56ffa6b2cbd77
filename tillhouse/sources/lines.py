"""Split landed files into lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, regexp_replace

from tillhouse.datasets import HEADERLESS_DATASETS
from tillhouse.functions.literals import literal
from tillhouse.functions.predicates import not_in
from tillhouse.sources.xlsx import LINE_BREAK_PLACEHOLDERS, HEADER_END

# Decoding replaces invalid byte sequences with U+FFFD.
HAS_ENCODING_ERRORS = r"contains(content, '\uFFFD')"

_WITHOUT_BYTE_ORDER_MARK = (
    r"IF(startswith(content, '\uFEFF'), substr(content, 2), content)"
)

_HAS_HEADER = not_in("dataset", HEADERLESS_DATASETS)
_FILE_METADATA_COLUMNS = ("dataset", "file_name", "batch_date")

# Lines are shuffled in blocks of this size so that a large file is parsed in parallel.
BLOCK_LINES = 2000
TASK_LINES = 200_000


class LandedFiles(NamedTuple):
    """Landed files. Files too large for one task have empty content; their lines are in ``pieces``."""

    files: DataFrame
    pieces: DataFrame | None = None


def split_into_lines(files: DataFrame) -> DataFrame:
    """Add each file's ``lines``, without line terminators, and its ``header_line`` if it has one."""
    lines_expr = rf"split({_WITHOUT_BYTE_ORDER_MARK} || '\n', '\r?\n')"
    header_expr = f"IF({_HAS_HEADER}, lines[0], NULL) AS header_line"
    return files.selectExpr("*", f"{lines_expr} AS lines").selectExpr("*", header_expr)


def summarise_files(files: DataFrame) -> DataFrame:
    """Return each file's metadata with its ``data_lines`` count, ``corrupt`` flag and content ``digest``."""
    non_empty_count = "coalesce(array_size(array_remove(lines, '')), 0)"
    return split_into_lines(files).selectExpr(
        "file_id",
        *_FILE_METADATA_COLUMNS,
        "declared_records",
        f"bigint({non_empty_count} - IF(header_line <> '', 1, 0)) AS data_lines",
        f"content IS NULL OR {HAS_ENCODING_ERRORS} AS corrupt",
        "sha2(content, 256) AS digest",
    )


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty, non-header line, with its file's metadata and header.

    ``line_no`` is 1-based and counts every line in the file, matching the line number in an editor.
    """
    inline_header = f"split_part(line, {literal(HEADER_END)}, -2)"
    return (
        split_into_lines(files)
        # With a non-outer explode, Spark would infer a filter that splits every file two more times.
        .selectExpr(
            "file_id",
            *_FILE_METADATA_COLUMNS,
            "header_line",
            "posexplode_outer(lines) AS (position, line)",
        )
        .filter("line <> '' AND (position > 0 OR header_line IS NULL)")
        .selectExpr(
            "file_id",
            "position + 1 AS line_no",
            *_FILE_METADATA_COLUMNS,
            f"{_restore_cell_line_breaks(f"coalesce(nullif({inline_header}, ''), header_line)", 'header_line')} AS header_line",
            f"{_restore_cell_line_breaks(f'split_part(line, {literal(HEADER_END)}, -1)', 'line')} AS raw_line",
        )
    )


def _restore_cell_line_breaks(workbook_expr: str, fallback_expr: str) -> str:
    """Build SQL that restores in-cell line breaks for workbooks and uses ``fallback_expr`` for other files."""
    restored_expr = (
        rf"translate({workbook_expr}, {literal(LINE_BREAK_PLACEHOLDERS)}, '\r\n')"
    )
    return f"IF(endswith(lower(file_name), '.xlsx'), {restored_expr}, {fallback_expr})"


def number_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`explode_data_lines`, for files scanned in blocks with one ``line`` per row.

    ``block`` is the block's byte offset in its file. Lines are numbered within each block, then
    offset by the total line count of the preceding blocks.
    """
    lines = lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    lines = lines.withColumn("place", monotonically_increasing_id())
    window = "OVER (PARTITION BY file_id ORDER BY block)"
    block_offsets = (
        lines.groupBy("file_id", "block")
        .agg(
            expr("count(*) AS lines"),
            expr("min_by(line, IF(block = 0, place, NULL)) AS top"),
        )
        .selectExpr(
            "file_id",
            "block",
            f"sum(lines) {window} - lines AS earlier",
            f"first(top) {window} AS top",
        )
    )
    numbered_lines = lines.selectExpr(
        "*", "row_number() OVER (PARTITION BY file_id, block ORDER BY place) AS number"
    )
    return (
        numbered_lines.join(block_offsets, ["file_id", "block"])
        .selectExpr(
            "file_id",
            "int(earlier + number) AS line_no",
            *_FILE_METADATA_COLUMNS,
            f"IF({_HAS_HEADER}, top, NULL) AS header_line",
            "line AS raw_line",
        )
        .filter("raw_line <> '' AND (line_no > 1 OR header_line IS NULL)")
    )


def rebalance_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines evenly, regardless of file size."""
    blocks = lines.selectExpr("*", f"line_no DIV {BLOCK_LINES} AS _block")
    return blocks.repartition("file_id", "_block").drop("_block")


def repartition_for_parsing(lines: DataFrame, dataset: str) -> DataFrame:
    """Repartition a dataset's stored lines based on row count so that parsing can use all cores.

    Spark sizes partitions by bytes. Lines compress well and are slow to parse, so that would leave most cores idle.
    """
    lines = lines.filter(col("dataset") == dataset)
    num_lines = lines.count()
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, num_lines // BLOCK_LINES), num_lines // TASK_LINES
    )
    return (
        lines.repartition(num_partitions, "file_id", "line_no")
        if num_partitions > 1
        else lines
    )
