"""SparkSession creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS_LOCK = threading.RLock()

INPUT_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000

# With few partitions, even a key with a third of all rows stays below the default skew factor of 5.
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEW_FACTOR: "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def enable_skew_join_splitting(spark: SparkSession) -> None:
    """Lower the session's skew factor so AQE splits skewed partitions, unless the user has set it."""
    if spark.conf.get(_SKEW_FACTOR, None) is None:
        spark.conf.set(_SKEW_FACTOR, DEFAULT_SETTINGS[_SKEW_FACTOR])


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions based on input size, unless the user has set it."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions", min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Session settings are shared across threads; hold ``SETTINGS_LOCK`` where threads could race.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
