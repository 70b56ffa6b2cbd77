"""Read files from a landing folder as ``source_files`` rows or as lines.

Files land at ``<folder>/dataset=<name>/batch_date=<yyyy-MM-dd>/<file>``, so a job that filters by
dataset or batch date lists only the matching partitions. Text files are decoded as UTF-8 and Excel
workbooks are converted to CSV, so the delivery audit, drift checks, bronze load and contracts can
process them uniformly. Landed files are never modified.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, udf

from tillhouse.execution import collect_bounded, create_literal_df
from tillhouse.operators.joins import union_all
from tillhouse.sources import xlsx
from tillhouse.sources.lines import LandedFiles
from tillhouse.storage.files import Folder

# Pickle the workbook reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WHOLE_FILE_BYTES_SETTING = "spark.tillhouse.landing.wholeFileBytes"
WHOLE_FILE_BYTES = 32 << 20

_PARTITION_SCHEMA = "dataset string, batch_date date"
_LANDED_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {_PARTITION_SCHEMA}"
_WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"
_IS_TEXT = "NOT endswith(lower(path), '.xlsx')"

# The file ID is a hash of the file's location relative to the landing folder, so it is stable.
_FILE_NAME_EXPR = "substring_index(path, '/', -1)"
_FILE_IDENTITY_COLUMNS = (
    f"xxhash64(dataset, batch_date, {_FILE_NAME_EXPR}) AS file_id",
    "dataset",
    "batch_date",
    f"{_FILE_NAME_EXPR} AS file_name",
)


class LandingFolder:
    """A reader for landed files, optionally filtered by dataset and maximum batch date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        datasets: Collection[str] | None = None,
        until: date | None = None,
    ):
        self.spark, self.path = spark, path
        self.days = {
            (dataset, day): f"{path}/dataset={dataset}/batch_date={day}"
            for dataset in _list_partition_values(spark, path, "dataset")
            if datasets is None or dataset in datasets
            for day in map(
                date.fromisoformat,
                _list_partition_values(
                    spark, f"{path}/dataset={dataset}", "batch_date"
                ),
            )
            if until is None or day <= until
        }

    def files(self, max_text_bytes: int | None = None) -> DataFrame:
        """Return one row per file, each read by a single task. Text files over the limit get empty content."""
        files = self._whole("*")
        text_files = files.filter(_IS_TEXT)
        within_limit = (
            "true" if max_text_bytes is None else f"length <= {max_text_bytes}"
        )
        decoded_files = text_files.filter(within_limit).withColumn(
            "content", expr("make_valid_utf8(string(content))")
        )
        large_files = text_files.filter(f"NOT {within_limit}").withColumn(
            "content", lit("")
        )
        workbooks = decode_workbooks(self._whole(_WORKBOOK_GLOB))
        return union_all(
            [
                _to_source_files(decoded_files),
                _to_source_files(large_files),
                workbooks,
                self._empty(files),
            ]
        )

    def deliveries(self) -> LandedFiles:
        """Return all files. Large text files are read as lines in parallel, so they can be of any size."""
        max_bytes = int(
            self.spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(WHOLE_FILE_BYTES))
        )
        if not self.days:
            return LandedFiles(self.files())
        paths = list(self.days.values())
        lines = self.spark.read.load(
            paths,
            "text",
            f"value string, {_PARTITION_SCHEMA}",
            basePath=self.path,
            lineSep="\n",
        )
        lines_with_offsets = lines.filter(
            f"_metadata.file_size > {max_bytes}"
        ).selectExpr(
            "*",
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "_metadata.file_block_start AS block",
        )
        large_file_lines = lines_with_offsets.filter(_IS_TEXT).selectExpr(
            *_FILE_IDENTITY_COLUMNS, "block", "make_valid_utf8(value) AS line"
        )
        return LandedFiles(self.files(max_bytes), large_file_lines)

    def _whole(self, pattern: str) -> DataFrame:
        if not self.days:
            return create_literal_df(self.spark, [], _LANDED_SCHEMA)
        paths = list(self.days.values())
        return self.spark.read.load(
            paths,
            "binaryFile",
            _LANDED_SCHEMA,
            basePath=self.path,
            pathGlobFilter=pattern,
        )

    def _empty(self, files: DataFrame) -> DataFrame:
        """Find zero-byte files, which Spark skips, by listing partitions that have fewer rows than files."""
        partition_counts = collect_bounded(
            files.groupBy("dataset", "batch_date").count(), len(self.days)
        )
        row_counts = {(dataset, day): count for dataset, day, count in partition_counts}
        empty_files = [
            (name, *partition, "")
            for partition, path in self.days.items()
            if (folder := Folder(self.spark, path)).count()
            > row_counts.get(partition, 0)
            for name in folder.empty_files()
        ]
        return _to_source_files(
            create_literal_df(
                self.spark,
                empty_files,
                f"path string, {_PARTITION_SCHEMA}, content string",
            )
        )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Convert landed workbooks to ``source_files`` rows. Corrupt workbooks get null content."""
    # Each row holds an entire file, so Arrow batching would only increase memory usage.
    to_csv_udf = udf(xlsx.workbook_as_csv, "string", useArrow=False)
    return _to_source_files(files.withColumn("content", to_csv_udf("content")))


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    parts = (name.partition("=") for name in Folder(spark, path).names())
    return [value for name, _, value in parts if name == column]


def _to_source_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *_FILE_IDENTITY_COLUMNS, "int(NULL) AS declared_records", "content"
    )
