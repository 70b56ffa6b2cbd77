"""Conversion propensity and late delivery risk models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CAMPAIGN_CUSTOMERS,
    CAMPAIGNS,
    CUSTOMERS,
    ORDER_HEADERS,
    SHIPMENTS,
)
from tillhouse.functions.predicates import trim_upper_ascii
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.definitions import IS_DELIVERED, with_customer_state
from tillhouse.plans.models.classifier import train_and_score
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import WarehouseLike, open_warehouse

CONVERSION_FEATURES = {
    "channel": trim_upper_ascii("channel"),
    "customer_status": trim_upper_ascii("customer_status"),
    "years_as_customer": "floor(datediff(targeted_date, signup_date) / 365)",
}

LATENESS_FEATURES = {
    "carrier": trim_upper_ascii("carrier"),
    "state": trim_upper_ascii("state"),
    "month": "month(shipment_date)",
    "promised_days": "datediff(expected_delivery_date, shipment_date)",
}


def conversion_propensity(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict the conversion probability of each campaign touch on or after ``score_from``.

    The model is trained on earlier touches using campaign and customer features. Fields recorded
    after the touch are excluded from the features to avoid target leakage.
    """
    source = open_source(spark, source)
    id_cols = ["id", "campaign_id", "customer_id"]
    touches = source.current(CAMPAIGN_CUSTOMERS, *id_cols, "targeted_date", "converted")
    campaigns = source.current(CAMPAIGNS, "campaign_id", "channel")
    customers = source.current(
        CUSTOMERS, "customer_id", "signup_date", "customer_status"
    )
    examples = join_lookup(
        join_lookup(touches, campaigns, "campaign_id"), customers, "customer_id"
    ).selectExpr(
        "*", "converted AS label", f"targeted_date >= DATE '{score_from}' AS is_scored"
    )
    warehouse = open_warehouse(spark, warehouse)
    return train_and_score(
        examples, CONVERSION_FEATURES, id_cols, warehouse, "conversion_propensity"
    )


def late_delivery_risk(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict the probability of late delivery for each shipment on or after ``score_from``.

    The model is trained on earlier delivered shipments, using only features known at dispatch.
    """
    source = open_source(spark, source)
    orders = source.current(ORDER_HEADERS, "order_id", "customer_id")
    shipments = with_customer_state(
        join_lookup(source.current(SHIPMENTS), orders, "order_id"), source
    )
    examples = shipments.selectExpr(
        "*",
        f"IF({IS_DELIVERED}, actual_delivery_date > expected_delivery_date, NULL) AS label",
        f"shipment_date >= DATE '{score_from}' AS is_scored",
    )
    warehouse = open_warehouse(spark, warehouse)
    passthrough_cols = ["shipment_id", "carrier"]
    return train_and_score(
        examples, LATENESS_FEATURES, passthrough_cols, warehouse, "late_delivery_risk"
    )
