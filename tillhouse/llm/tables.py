"""Read the input tables of a corpus directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from any file system Spark supports."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
