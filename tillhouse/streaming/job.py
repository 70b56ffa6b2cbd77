"""Base class for streaming jobs: landing directories, checkpointing and exactly-once writes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import Dataset
from tillhouse.execution import run_concurrently
from tillhouse.session import SETTINGS_LOCK, session_settings
from tillhouse.sources import Source
from tillhouse.sources.ledger import PendingRows
from tillhouse.storage import Warehouse
from tillhouse.storage.files import Folder

DEFAULT_SLICES = 3

# A stateful query's partition count is fixed when it first starts, regardless of how its state grows.
STATE_PARTITIONS_SETTING = "spark.tillhouse.streaming.statePartitions"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BATCH_SETTINGS = ("spark.sql.adaptive.enabled", _SHUFFLE_PARTITIONS)


class StreamJob(ABC):
    """A streaming query and its tables, stored under ``streams/<name>`` in a warehouse.

    Input arrives as Parquet files in subdirectories of ``landing/<dataset>``. Subclasses define how to
    combine the input streams (:meth:`transform`), write each micro-batch (:meth:`store`), and
    build the result from their tables (:meth:`result`).

    Duplicates are detected however late they arrive, so state grows with the number of distinct rows.
    The state partition count is ``spark.tillhouse.streaming.statePartitions``, defaulting to the session's
    shuffle partition count, and is never lower than the number of cluster cores.
    """

    name: ClassVar[str]
    inputs: ClassVar[Sequence[Dataset]]

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.home = Warehouse(self.spark, warehouse.path(f"streams/{self.name}"))
        self.batch_log = self.home.log("batches")
        self.landing_log = self.home.log("landings")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: int) -> dict[str, Any]:
        """Write one micro-batch to the job's tables as load ``load_id``, and return metrics to log.

        Cache the output of a stateful operator if it is used more than once.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all micro-batches processed so far."""

    def first_arrivals(self, events_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Deduplicate on ``key_cols``, emitting each key only in the micro-batch where it first appears.

        ``dropDuplicates`` would shuffle every duplicate of an event to one task, whereas partial
        aggregation combines them before the shuffle. The state stores the timestamp of the micro-batch
        that first saw each event, which Spark preserves when it replays that batch.
        """
        return (
            events_df.selectExpr(*key_cols, "now() AS _batch_time")
            .groupBy(*key_cols)
            .agg(F.min("_batch_time").alias("_first_seen"))
            .filter("_first_seen = now()")
            .drop("_first_seen")
        )

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        self._publish_landings()
        streams = [
            self.spark.readStream.schema(dataset.schema).parquet(
                self.home.path(f"landing/{dataset.name}"), recursiveFileLookup=True
            )
            for dataset in self.inputs
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.home.path("checkpoint"))
            .foreachBatch(self._store_once)
        )
        with SETTINGS_LOCK:
            settings = {
                **_STATE_SETTINGS,
                _SHUFFLE_PARTITIONS: str(self._state_partitions()),
            }
            with session_settings(self.spark, settings):
                return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has landed since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def land(self, *input_dfs: DataFrame, **metadata: Any) -> None:
        """Write one DataFrame per input to the landing directories.

        Each is staged first and published only after the log entry is committed, so the stream never
        reads a partial write, or data that will be rewritten when an interrupted run is retried.
        """
        landing_id = self.landing_log.next_number()
        writes = (
            partial(self.home.table(f"incoming/{dataset.name}/{landing_id}").save, df)
            for dataset, df in zip(self.inputs, input_dfs, strict=True)
        )
        run_concurrently(self.spark, *writes)
        self.landing_log.commit(landing_id, **metadata)
        self._publish_landings()

    def backfill(self, source: Source, slices: int = DEFAULT_SLICES) -> DataFrame:
        """Stream all source rows that have not landed yet, and return the result.

        This includes late-arriving rows for previously landed days. Days are processed in order, in at
        most ``slices`` micro-batches, and a day is never split across batches.
        """
        stamps = next(
            (
                entry["stamps"]
                for entry in self.landing_log.newest_first()
                if "stamps" in entry
            ),
            {},
        )
        if self.landing_log.last():
            self.catch_up()
        pending_by_table = {
            table: PendingRows(source, table, stamps.setdefault(table.name, {}))
            for table in self.inputs
        }
        for days in _split_days(
            sorted(
                {day for pending in pending_by_table.values() for day in pending.stamps}
            ),
            slices,
        ):
            input_dfs = [
                pending.rows(self._landed(table), days)
                for table, pending in pending_by_table.items()
            ]
            stamps = {
                table.name: stamps[table.name]
                | {day: pending.stamps[day] for day in days if day in pending.stamps}
                for table, pending in pending_by_table.items()
            }
            self.land(*input_dfs, stamps=stamps)
            self.catch_up()
        return self.result()

    def _landed(self, dataset: Dataset) -> DataFrame:
        self._publish_landings()
        reader = self.spark.read.schema(
            f"{dataset.schema}, read_fault string, raw_record string"
        )
        return reader.parquet(
            self.home.path(f"landing/{dataset.name}"), recursiveFileLookup=True
        )

    def _publish_landings(self) -> None:
        for dataset in self.inputs:
            staging_dir = Folder(self.spark, self.home.path(f"incoming/{dataset.name}"))
            landing_dir = Folder(self.spark, self.home.path(f"landing/{dataset.name}"))
            landing_dir.create()
            for landing_id in staging_dir.names():
                if self.landing_log.entry(int(landing_id)):
                    staging_dir.move(landing_id, landing_dir)

    def _state_partitions(self) -> int:
        settings = (
            self.spark.conf.get(name, None)
            for name in (STATE_PARTITIONS_SETTING, _SHUFFLE_PARTITIONS)
        )
        return max(
            int(next(filter(None, settings), 1)),
            self.spark.sparkContext.defaultParallelism,
        )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1
        if self.batch_log.entry(load_id):
            # The batch is already written, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        # Adaptive query execution is disabled in the streaming session, but the batch writes need it.
        with SETTINGS_LOCK:
            batch_settings = {
                name: self.spark.conf.get(name) for name in _BATCH_SETTINGS
            }
        with session_settings(batch_df.sparkSession, batch_settings):
            self.batch_log.commit(load_id, **self.store(batch_df, load_id))


def _split_days(days: Sequence[str], slices: int) -> Iterator[Sequence[str]]:
    """Split the days into at most ``slices`` contiguous chunks of roughly equal size."""
    boundaries = sorted({math.ceil(len(days) * i / slices) for i in range(slices + 1)})
    return (days[start:end] for start, end in pairwise(boundaries))
