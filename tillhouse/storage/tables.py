"""Parquet tables with three write modes: full overwrite, append, and upsert by key.

Incremental jobs number their loads and maintain one invariant: load *n* reads only the output of
earlier loads, and writes only to directories numbered *n*. Retries are therefore idempotent:
rerunning an interrupted load overwrites only that load's own output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.execution import observe_metrics, create_literal_df
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.storage.files import Folder

MIN_BYTES_FOR_PRUNING = 4 << 20

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Table:
    """A Parquet table that is overwritten on each run, partitioned by ``partition_by``.

    Sorting files by ``sort_by`` lets scans skip row groups and pages that cannot match their filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._schema: StructType | None = None

    def write(self, df: DataFrame, /, **metrics: str) -> dict[str, Any]:
        """Overwrite the table and return the written row count (``rows``) and the given SQL aggregates."""
        df, observation = observe_metrics(
            self._arrange(df), **{"rows": "count(*)", **metrics}
        )
        self._overwrite(df)
        return observation.get

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(self.path)

    def save(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self._overwrite(self._arrange(df))
        return self.read()

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )

    def _overwrite(self, df: DataFrame) -> None:
        self._schema = df.schema
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.path, "overwrite", self.partition_by or None
        )


class AppendTable:
    """An append-only table with one directory per load. Readers see only completed loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._declared = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)

    def _load_path(self, load_id: int) -> str:
        return f"{self.path}/load={load_id}"

    def write(self, load_id: int, df: DataFrame, /, **metrics: str) -> dict[str, Any]:
        """Write one load, overwriting any previous attempt at that load."""
        load_table = Table(
            self.spark, self._load_path(load_id), self.partition_by, self.sort_by
        )
        return load_table.write(df.to(self._declared), **metrics)

    def size(self, load_ids: Sequence[int]) -> int:
        return sum(self._folder.size(f"load={load_id}") for load_id in load_ids)

    def loads(self, before: int | None = None, after: int = 0) -> list[int]:
        """Return the IDs of completed loads between ``after`` and ``before`` (exclusive), ascending."""
        names = (name for name in self._folder.names() if name.startswith("load="))
        load_ids = sorted(int(name.removeprefix("load=")) for name in names)
        ids_in_range = (
            load_id
            for load_id in load_ids
            if after < load_id and (before is None or load_id < before)
        )
        return [
            load_id
            for load_id in ids_in_range
            if self._folder.has(f"load={load_id}/_SUCCESS")
        ]

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read only the given loads."""
        if not load_ids:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        paths = map(self._load_path, load_ids)
        if not self.partition_by:
            return reader.parquet(*paths)
        # Partition paths cannot distinguish empty strings from nulls, and partition values are never null.
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.select(*self._declared.names).fillna("", list(self.partition_by))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read all loads, or those with IDs below ``before``. See ``KeyedTable.read`` for ``only``."""
        load_ids = self.loads(before)
        return (
            self.read_loads(load_ids)
            if only is None
            else _filter_with_pruning(
                self.read_loads(load_ids), only, self.size(load_ids)
            )
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where each load writes only its changed rows.

    Reads return the latest version of each key. Files are sorted by key and key lookups skip unrelated
    data, so a load's cost scales with its changes rather than the table size. Every ``compact_every``
    loads, the changes are compacted into one directory; the full snapshot is rewritten only once the
    changes reach its size. ``partition_by`` must be a subset of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_every: int = 20,
    ):
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self.values = [name for name in self.columns if name not in self.key]
        self.compact_every = compact_every
        storage_schema = f"{schema}, _load bigint, _deleted boolean"
        self._snapshots, self._merges, self._changes = (
            AppendTable(spark, f"{path}/{name}", storage_schema, partition_by, key)
            for name in ("snapshots", "merges", "changes")
        )

    def write(
        self, load_id: int, df: DataFrame, delete_if: str = "false"
    ) -> dict[str, Any]:
        """Upsert the given rows, which must be unique by key. Rows matching ``delete_if`` are deleted."""
        self._compact_if_due(before=load_id)
        changes_df = df.selectExpr(
            "*", f"{load_id} AS _load", f"{delete_if} AS _deleted"
        )
        return self._changes.write(load_id, changes_df, deleted="count_if(_deleted)")

    def replace(
        self, load_id: int, old_df: DataFrame, new_df: DataFrame
    ) -> dict[str, Any]:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the diff."""
        values_expr = f"struct({', '.join(self.values)})"
        combined_df = old_df.selectExpr(*self.key, f"{values_expr} AS old").unionByName(
            new_df.selectExpr(*self.key, f"{values_expr} AS new"),
            allowMissingColumns=True,
        )
        diff_df = (
            combined_df.groupBy(*self.key)
            .agg(expr("max(old) AS old"), expr("max(new) AS new"))
            .filter("NOT old <=> new")
            .selectExpr(
                *self.key, "coalesce(new, old) AS latest", "new IS NULL AS gone"
            )
        )
        return self.write(
            load_id, diff_df.selectExpr(*self.key, "latest.*", "gone"), "gone"
        )

    def add(
        self, load_id: int, increments_df: DataFrame, delete_if: str = "false"
    ) -> dict[str, Any]:
        """Add increments to the existing totals, writing only the affected keys."""
        existing_df = self.read(before=load_id).selectExpr("*", "false AS touched")
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in self.values]
        totals_df = (
            existing_df.unionByName(
                increments_df.selectExpr(*self.columns, "true AS touched")
            )
            .groupBy(*self.key)
            .agg(*sum_exprs, expr("bool_or(touched) AS touched"))
        )
        return self.write(load_id, totals_df.filter("touched"), delete_if)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to load ``before``.

        ``only`` contains distinct values for a subset of the key columns. Rows are filtered to those
        values before the latest version of each key is resolved.
        """
        return (
            self._latest(self._parts(before), only)
            .filter("NOT _deleted")
            .selectExpr(*self.columns)
        )

    def versions(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include superseded row versions. Here ``only`` may contain any column."""
        return self._stack(self._parts(before), only)

    def changes(self, *load_ids: int) -> DataFrame:
        """Return the rows upserted by the given loads."""
        return (
            self._changes.read_loads(load_ids)
            .filter("NOT _deleted")
            .selectExpr(*self.columns)
        )

    def has(self, load_id: int) -> bool:
        """Return whether the load, or a previous attempt at it, has written to the table."""
        return bool(self._changes.loads(load_id + 1, after=load_id - 1))

    def is_new(self, before: int) -> bool:
        """Return True if no load prior to ``before`` has written to the table."""
        return not any(self._parts(before).values())

    def _parts(self, before: int | None) -> dict[AppendTable, list[int]]:
        """Return the load IDs of the latest snapshot, the latest merge since, and the changes after both."""
        snapshot_ids = self._snapshots.loads(before)[-1:]
        merge_ids = self._merges.loads(before, after=max(snapshot_ids, default=0))[-1:]
        change_ids = self._changes.loads(
            before, after=max(snapshot_ids + merge_ids, default=0)
        )
        return {
            self._snapshots: snapshot_ids,
            self._merges: merge_ids,
            self._changes: change_ids,
        }

    def _stack(
        self, loads_by_table: Mapping[AppendTable, list[int]], only: DataFrame | None
    ) -> DataFrame:
        if not any(loads_by_table.values()):
            return self._changes.read_loads([])
        versions_df = union_all(
            table.read_loads(ids) for table, ids in loads_by_table.items() if ids
        )
        if only is None:
            return versions_df
        return _filter_with_pruning(
            versions_df,
            only,
            sum(table.size(ids) for table, ids in loads_by_table.items()),
        )

    def _latest(
        self,
        loads_by_table: Mapping[AppendTable, list[int]],
        only: DataFrame | None = None,
    ) -> DataFrame:
        versions_df = self._stack(loads_by_table, only)
        if sum(map(len, loads_by_table.values())) <= 1:
            return versions_df
        latest_expr = expr(
            f"max_by(struct({', '.join(['_load', '_deleted', *self.values])}), _load) AS latest"
        )
        return (
            versions_df.groupBy(*self.key)
            .agg(latest_expr)
            .selectExpr(*self.key, "latest.*")
        )

    def _compact_if_due(self, before: int) -> None:
        loads_by_table = self._parts(before)
        if len(loads_by_table[self._changes]) < self.compact_every:
            return
        last_load_id = loads_by_table[self._changes][-1]
        sizes = [table.size(ids) for table, ids in loads_by_table.items()]
        if 2 * sizes[0] > sum(sizes):
            self._merges.write(
                last_load_id, self._latest(loads_by_table | {self._snapshots: []})
            )
        else:
            self._snapshots.write(
                last_load_id, self._latest(loads_by_table).filter("NOT _deleted")
            )


def _filter_with_pruning(df: DataFrame, only: DataFrame, size_bytes: int) -> DataFrame:
    """Return the rows matching ``only``. Key-range pruning costs a Spark job, so small tables skip it."""
    column, dtype = only.dtypes[0]
    if dtype == "string" and size_bytes >= MIN_BYTES_FOR_PRUNING:
        df = df.filter(build_key_range_filter(only, column))
    return join_lookup(df, only, only.columns, "left_semi")
