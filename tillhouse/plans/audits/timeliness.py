"""Data freshness and batch volume audits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import INGESTED_TABLES, EXPORTS, Dataset
from tillhouse.execution import create_literal_df
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.joins import union_all
from tillhouse.sources import Source, SourceLike, open_source

_BATCH_DATE_WINDOW = "PARTITION BY dataset ORDER BY batch_date"


def dataset_freshness(
    spark: SparkSession,
    source: SourceLike,
    max_age_seconds: int = 86_400,
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the age of each export's latest update as of the start of each day.

    A dataset is ``stale`` if it has no updates yet or the age exceeds its threshold in ``limits``
    (``max_age_seconds`` by default). Only batches delivered by that day are considered, so the result
    does not depend on when the report runs.
    """
    default_limits = {dataset.name: max_age_seconds for dataset in EXPORTS}
    if unknown := sorted(set(limits or ()) - set(default_limits)):
        raise ValueError(f"there are no exports named {unknown}")
    cases = " ".join(
        f"WHEN '{name}' THEN {seconds}"
        for name, seconds in {**default_limits, **(limits or {})}.items()
    )
    batches_df = _group_by_batch(open_source(spark, source), EXPORTS, "updated_at").agg(
        F.max("batch_date").alias("delivered"), F.max("updated_at").alias("newest")
    )
    expected_df = create_literal_df(
        spark, [(dataset.name,) for dataset in EXPORTS], "dataset string"
    )
    age = "bigint(CAST(as_of AS timestamp_ntz) - newest_update)"
    return (
        fill_gaps(
            union_all([batches_df, expected_df]),
            "batch_date",
            "day",
            by=["dataset"],
            common_span=True,
        )
        .selectExpr(
            "dataset",
            "batch_date AS as_of",
            f"max(delivered) OVER ({_BATCH_DATE_WINDOW}) AS last_batch",
            f"max(newest) OVER ({_BATCH_DATE_WINDOW}) AS newest_update",
        )
        .selectExpr(
            "*",
            f"{age} AS age_seconds",
            f"({age} > CASE dataset {cases} END) IS NOT FALSE AS stale",
        )
    )


def batch_volume_anomalies(
    spark: SparkSession, source: SourceLike, history_days: int = 7, factor: int = 2
) -> DataFrame:
    """Compare each table's daily row count with its mean over the preceding ``history_days``.

    The ``verdict`` is ``low`` or ``high`` if the two differ by more than ``factor`` times, ``no_history``
    until a full window is available, and ``ok`` otherwise. A day without a batch counts as 0 rows.
    """
    batch_counts_df = _group_by_batch(open_source(spark, source), INGESTED_TABLES).agg(
        expr("count(*) AS row_count")
    )
    window = f"OVER ({_BATCH_DATE_WINDOW} ROWS BETWEEN {history_days} PRECEDING AND 1 PRECEDING)"
    return (
        fill_gaps(batch_counts_df, "batch_date", "day", by=["dataset"])
        .fillna(0)
        .selectExpr(
            "*",
            f"IF(count(*) {window} = {history_days}, sum(row_count) {window}, NULL) AS earlier",
        )
        .selectExpr(
            *batch_counts_df.columns,
            f"earlier / {history_days} AS baseline",
            f"""CASE WHEN earlier IS NULL THEN 'no_history'
                     WHEN row_count * {history_days} * {factor} < earlier THEN 'low'
                     WHEN row_count * {history_days} > earlier * {factor} THEN 'high'
                     ELSE 'ok' END AS verdict""",
        )
    )


def _group_by_batch(
    source: Source, datasets: Iterable[Dataset], *columns: str
) -> GroupedData:
    combined_df = union_all(
        source.read(dataset).selectExpr(
            f"'{dataset.name}' AS dataset", "batch_date", *columns
        )
        for dataset in datasets
    )
    return combined_df.groupBy("dataset", "batch_date")
