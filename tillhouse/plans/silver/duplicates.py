"""Classify and cluster duplicate records without removing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import CUSTOMERS, PAYMENTS, Dataset
from tillhouse.functions.predicates import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    any_null,
    trim_upper_ascii,
    matches,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import OrderedGroups, agg_following, agg_preceding
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import stage


def classify_duplicates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every payment row labelled with its ``duplicate_class``.

    A payment with a new id but the same order, method and amount as another is a
    ``repeat_transaction``. See :func:`classify_rows` for the other classes.
    """
    payments = open_source(spark, source).with_row_ids(PAYMENTS)
    return classify_rows(
        payments, PAYMENTS, ["order_id", "payment_method", "payment_amount"]
    )


def classify_rows(
    df: DataFrame, dataset: Dataset, transaction_cols: Sequence[str]
) -> DataFrame:
    """Classify each row of an export by comparing it with earlier rows for the same key.

    ``df`` must include ``_row_id``. Arrival order is defined by ``batch_date``, then ``updated_at``,
    then the remaining columns. Each row gets the first matching class:

    - ``no_key``: the key is null;
    - ``true_duplicate``: an earlier row is identical;
    - ``source_retry``: an earlier row differs only in ``batch_date``;
    - ``conflict``: an earlier row has the same ``updated_at``;
    - ``late_arrival``: a newer version arrived first;
    - ``update``: any other row arrived first;
    - ``repeat_transaction``: the first row of a smaller key has the same ``transaction_cols`` values;
    - ``original``.
    """
    transaction_groups = OrderedGroups(
        transaction_cols, [*dataset.key, "_row_id"], like=df
    )
    annotated_df = transaction_groups.annotate(
        _classify_within_keys(df, dataset),
        earlier_keys=agg_preceding("count", "IF(within_key IS NULL, 1, NULL)"),
    )
    is_repeat = f"earlier_keys > 0 AND NOT {any_null(transaction_cols)}"
    return annotated_df.selectExpr(
        *dataset.columns,
        f"coalesce(within_key, IF({is_repeat}, 'repeat_transaction', 'original')) AS duplicate_class",
    )


def _classify_within_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``within_key``: the row's duplicate class, or null for the first row of a key.

    Rows are sorted by version rather than arrival, so rows with identical content are adjacent. In
    this order, a preceding row arrived earlier unless its ``batch_date`` is later, and a following
    row arrived earlier only if its ``batch_date`` is earlier.
    """
    content_struct = f"struct({', '.join(name for name in dataset.content if name not in dataset.key)})"
    version_groups = OrderedGroups(
        dataset.key, [*dataset.precedence, "_row_id"], like=df
    )
    annotated_df = version_groups.annotate(
        df,
        neighbour=agg_preceding(
            "nearest", f"struct({content_struct} AS content, batch_date)"
        ),
        lower_peer=agg_preceding(
            "max", "struct(updated_at, -unix_date(batch_date), batch_date)"
        ),
        higher_peer=agg_following("min", "struct(updated_at, batch_date)"),
        lower_arrival=agg_preceding("min", "batch_date"),
        higher_arrival=agg_following("min", "batch_date"),
    )
    return annotated_df.selectExpr(
        *df.columns,
        f"""CASE WHEN {any_null(dataset.key)} THEN 'no_key'
                 WHEN neighbour.content = {content_struct}
                     THEN IF(neighbour.batch_date = batch_date, 'true_duplicate', 'source_retry')
                 WHEN lower_peer.updated_at <=> updated_at AND lower_peer.batch_date <= batch_date
                   OR higher_peer.updated_at <=> updated_at AND higher_peer.batch_date < batch_date
                     THEN 'conflict'
                 WHEN higher_arrival < batch_date THEN 'late_arrival'
                 WHEN lower_arrival <= batch_date THEN 'update' END AS within_key""",
    )


def duplicate_customer_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared emails or phone numbers.

    Returns one row per customer, with its cluster id (the smallest customer id) and cluster size.
    Email matching ignores ASCII case and surrounding spaces; malformed emails and phones are ignored.
    Each account gets an edge only to the smallest id with the same contact, avoiding all-pairs edges.
    """
    customers = stage(
        open_source(spark, source).current(CUSTOMERS, "customer_id", "email", "phone")
    )
    normalized_email = trim_upper_ascii("email")
    contacts = customers.selectExpr(
        "customer_id",
        f"""stack(2, IF({matches(normalized_email, EMAIL_PATTERN)}, {normalized_email}, NULL),
                     IF({matches("phone", PHONE_PATTERN)}, phone, NULL)) AS contact""",
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(contacts, shared_contacts, "contact", "inner").select(
        "customer_id", "first_holder"
    )
    cluster_members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered_customers = join_lookup(
        customers, cluster_members, "customer_id"
    ).selectExpr("customer_id", "coalesce(cluster_id, customer_id) AS cluster_id")
    return join_lookup(clustered_customers, cluster_sizes, "cluster_id").selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )
