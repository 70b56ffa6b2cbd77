"""Customer history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS
from tillhouse.operators.ordered import OrderedGroups, agg_following, agg_preceding
from tillhouse.operators.versions import get_latest_rows
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.deliveries import split_by_batch_date
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

TRACKED_COLUMNS = (
    "customer_name",
    "email",
    "phone",
    "city",
    "state",
    "country",
    "customer_status",
)

# An observation is a customer's attributes at a point in time.
CUSTOMER_OBSERVATIONS = CUSTOMERS.keyed_by("customer_id", "updated_at")

VERSION_SCHEMA = (
    f"customer_id string, version_no int, {', '.join(f'{name} string' for name in TRACKED_COLUMNS)},"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


class CustomerHistory:
    """Maintains SCD2 customer versions and the observations (``sightings``) they are derived from.

    Unchanged observations are stored too: a late-arriving row may fall between two identical ones
    and make the second the start of a new version.
    """

    def __init__(self, warehouse: Warehouse):
        self.sightings = warehouse.append_table(
            "customer_history/sightings",
            CUSTOMER_OBSERVATIONS.schema,
            sort_by=["customer_id"],
        )
        self.versions = warehouse.keyed_table(
            "customer_history/versions", VERSION_SCHEMA, ["customer_id", "version_no"]
        )
        self.log = warehouse.log("customer_history")

    def load(self, batch_df: DataFrame) -> dict[str, Any]:
        """Recompute the versions of the customers in this batch and write those that changed."""
        load_no = self.log.next_number()
        append_metrics = self.sightings.write(
            load_no, get_latest_rows(batch_df, CUSTOMER_OBSERVATIONS)
        )
        new_df = self.sightings.read_loads([load_no])
        keys_df = new_df.select("customer_id").distinct()
        versions_df = _build_versions(
            self.sightings.read(before=load_no, only=keys_df).unionByName(new_df)
        )
        version_metrics = self.versions.replace(
            load_no, self.versions.read(before=load_no, only=keys_df), versions_df
        )
        return self.log.commit(
            load_no,
            sightings=append_metrics["rows"],
            versions_written=version_metrics["rows"],
        )


def _build_versions(observations_df: DataFrame) -> DataFrame:
    window = OrderedGroups(["customer_id"], ["updated_at"], like=observations_df)
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    lagged_df = window.annotate(
        get_latest_rows(observations_df, CUSTOMER_OBSERVATIONS),
        was=agg_preceding("nearest", tracked_struct),
    )
    changes_df = window.annotate(
        lagged_df.filter(f"NOT was <=> {tracked_struct}").drop("was"),
        earlier=agg_preceding("count"),
        valid_to=agg_following("nearest", "updated_at"),
    )
    return changes_df.selectExpr(
        "customer_id",
        "int(earlier + 1) AS version_no",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_history(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    cuts: Sequence[date] = (date(2023, 12, 31),),
) -> DataFrame:
    """Load customers incrementally, splitting after each batch date in ``cuts``, and return all versions.

    A new version starts whenever a tracked column differs from the customer's previous row, ordered by
    ``updated_at``, and is valid until the next version starts.
    """
    history = CustomerHistory(open_warehouse(spark, warehouse))
    for batch_df in split_by_batch_date(
        open_source(spark, source).read(CUSTOMERS), cuts
    ):
        history.load(batch_df)
    return history.versions.read()
