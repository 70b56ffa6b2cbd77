"""Input sources for jobs, backed by a folder of exports or by existing DataFrames."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import SOURCE_FILES, Dataset
from tillhouse.functions.predicates import is_in
from tillhouse.operators.versions import get_latest_rows
from tillhouse.sources.csv_tables import read_csv_header, read_csv
from tillhouse.sources.deliveries import filter_by_batch_date
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.lines import (
    LandedFiles,
    explode_data_lines,
    number_lines,
    rebalance_lines,
)
from tillhouse.storage import stage
from tillhouse.storage.files import Folder

LANDING_FOLDER = "landing"

# Identifies a row of a Parquet table by its file path and row index.
PARQUET_ROW_ID = "xxhash64(_metadata.file_path) ^ _metadata.row_index"

# Identifies one version of a file without reading it.
FILE_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

_NULL_PARSE_COLUMNS = ("string(NULL) AS read_fault", "string(NULL) AS raw_record")


class Source(ABC):
    """A set of input tables."""

    @abstractmethod
    def read(self, dataset: Dataset) -> DataFrame:
        """Read all rows as delivered, with the dataset's declared columns."""

    def current(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the latest row for each key, optionally selecting only the given columns."""
        return get_latest_rows(self.read(dataset), dataset, columns)

    def files(
        self, datasets: Collection[str] | None = None, until: date | None = None
    ) -> DataFrame:
        """Return landed files, optionally filtered by dataset and maximum batch date."""
        files = filter_by_batch_date(self.read(SOURCE_FILES), until=until)
        return files if datasets is None else files.filter(is_in("dataset", datasets))

    def deliveries(
        self, datasets: Collection[str] | None = None, until: date | None = None
    ) -> LandedFiles:
        """Like :meth:`files`, for line-based jobs, which can handle files of any size."""
        return LandedFiles(self.files(datasets, until))

    def lines(self, datasets: Collection[str]) -> DataFrame:
        """Return the data lines of the datasets' landed files, balanced across partitions."""
        files, large_file_lines = self.deliveries(datasets)
        lines = rebalance_lines(explode_data_lines(files))
        return (
            lines
            if large_file_lines is None
            else lines.unionByName(number_lines(large_file_lines))
        )

    def narrowed_to(self, child_df: DataFrame) -> Source:
        """Return a source with at least the parent rows referenced by ``child_df``. Others may be pruned."""
        return self

    def is_dated(self, dataset: Dataset) -> bool:
        """Return whether rows keep their ``batch_date`` when the table is re-exported."""
        return True

    def with_origin(self, dataset: Dataset) -> DataFrame:
        """Read all rows with ``_origin``, ``_stamp`` and the CSV parse columns ``read_fault`` and ``raw_record``.

        ``_origin`` is the source file path, falling back to the table name. ``_stamp`` is a
        fingerprint that changes whenever the row may have changed.
        """
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in dataset.columns)
        return self.read(dataset).selectExpr(
            "*",
            *_NULL_PARSE_COLUMNS,
            f"'{dataset.name}' AS _origin",
            f"xxhash64({hash_inputs}) AS _stamp",
        )

    def with_row_ids(self, dataset: Dataset) -> DataFrame:
        """Read all rows with a ``_row_id`` that distinguishes duplicates and is stable across task retries."""
        return _stage_with_row_ids(self.read(dataset))


class FolderSource(Source):
    """A source backed by a folder of ``<dataset>.parquet`` or ``<dataset>.csv`` files or subfolders.

    Landed files are read from the ``landing`` subfolder if it exists, otherwise from ``source_files``.
    With ``suffix="_dirty"``, the copies written by fault injection take precedence over the originals.
    """

    def __init__(self, spark: SparkSession, path: str, suffix: str = ""):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.suffix = suffix

    def _locate(self, dataset: Dataset) -> str:
        stems = dict.fromkeys([dataset.name + self.suffix, dataset.name])
        candidates = [
            f"{stem}.{extension}" for stem in stems for extension in ("parquet", "csv")
        ]
        for name in candidates:
            if self.folder.has(name):
                return f"{self.folder.path}/{name}"
        raise FileNotFoundError(
            f"{self.folder.path} holds neither {' nor '.join(candidates)}"
        )

    def _landing(
        self, datasets: Collection[str] | None, until: date | None = None
    ) -> LandingFolder | None:
        if not self.folder.has(LANDING_FOLDER):
            return None
        return LandingFolder(
            self.spark, f"{self.folder.path}/{LANDING_FOLDER}", datasets, until
        )

    def read(self, dataset: Dataset) -> DataFrame:
        if dataset == SOURCE_FILES and (landing := self._landing(None)):
            return landing.files()
        path = self._locate(dataset)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, dataset).select(*dataset.columns)
        return self.spark.read.schema(dataset.schema).parquet(path)

    def files(
        self, datasets: Collection[str] | None = None, until: date | None = None
    ) -> DataFrame:
        landing = self._landing(datasets, until)
        return landing.files() if landing else super().files(datasets, until)

    def deliveries(
        self, datasets: Collection[str] | None = None, until: date | None = None
    ) -> LandedFiles:
        landing = self._landing(datasets, until)
        return landing.deliveries() if landing else super().deliveries(datasets, until)

    def is_dated(self, dataset: Dataset) -> bool:
        path = self._locate(dataset)
        return not path.endswith(".csv") or "batch_date" in read_csv_header(
            self.spark, path
        )

    def with_origin(self, dataset: Dataset) -> DataFrame:
        path = self._locate(dataset)
        if path.endswith(".csv"):
            df = read_csv(self.spark, path, dataset, metadata=True)
        else:
            df = self.read(dataset).selectExpr("*", *_NULL_PARSE_COLUMNS)
        return df.selectExpr(
            "*", "_metadata.file_path AS _origin", f"{FILE_FINGERPRINT} AS _stamp"
        ).drop("_metadata")

    def with_row_ids(self, dataset: Dataset) -> DataFrame:
        path = self._locate(dataset)
        if path.endswith(".csv"):
            return _stage_with_row_ids(read_csv(self.spark, path, dataset))
        return self.read(dataset).selectExpr(
            *dataset.columns, f"{PARQUET_ROW_ID} AS _row_id"
        )


def _stage_with_row_ids(df: DataFrame) -> DataFrame:
    return stage(df.selectExpr("*", "monotonically_increasing_id() AS _row_id"))


class FrameSource(Source):
    """A source backed by DataFrames keyed by dataset name, such as catalog tables or another job's output."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self.frames = frames

    def read(self, dataset: Dataset) -> DataFrame:
        return self.frames[dataset.name].selectExpr(*dataset.columns)


SourceLike = Source | Mapping[str, DataFrame] | str | os.PathLike


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Resolve a folder path, a mapping of names to DataFrames, or an existing source to a ``Source``."""
    if isinstance(source, Source):
        return source
    if isinstance(source, Mapping):
        return FrameSource(source)
    return FolderSource(spark, os.fspath(source))
