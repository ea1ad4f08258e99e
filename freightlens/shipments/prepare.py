"""Deduplicate, clean and enrich exported shipment records to one row per shipment.

Each ``*_columns`` function returns a group of derived columns that can be applied independently
with ``DataFrame.withColumns``. Ratios with a null operand or a zero divisor are null.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.rules import first_match, indicator
from freightlens.functions.text import address_part
from freightlens.functions.time import hours_between, utc_day, utc_hour
from freightlens.operators.joins import join_group_aggregates
from freightlens.operators.versions import get_latest_records

PREPARED_TABLE = "prepared_shipments"

CITY_LANE_KEYS = ("origin_city", "destination_city")
REGION_LANE_KEYS = ("origin_region", "destination_region")

SERVICE_LEVELS = ("Express", "Priority", "Standard")

# Exclusive upper bound of each distance bin, in miles.
DISTANCE_BINS = {"Local": 100, "Regional": 500, "National": 1000}
FARTHEST_BIN = "International"

CUBIC_INCHES_PER_FOOT = 1728


def get_latest_shipments(
    raw: DataFrame, order_by: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the latest record per shipment by ``order_by``, without merging across versions."""
    return get_latest_records(raw, ["shipment_id"], order_by)


def fill_missing(records: DataFrame, as_of: datetime) -> DataFrame:
    """Fill missing weight, dimensions, customer and shipment date with defaults (idempotent).

    A missing shipment date defaults to ``as_of``. ``is_dated`` flags rows with an original date,
    because forecasts and models must not train on imputed dates.
    """
    shipment_date_sql = "try_cast(shipment_date AS timestamp)"
    fill_exprs = {
        "weight": "coalesce(try_cast(weight AS double), 0)",
        "dimensions": "coalesce(dimensions, '0x0x0')",
        "customer_id": "coalesce(customer_id, 'UNKNOWN')",
        "shipment_date": f"coalesce({shipment_date_sql}, timestamp '{as_of.isoformat()}')",
        "delivery_date": "try_cast(delivery_date AS timestamp)",
    }
    if "is_dated" not in records.columns:
        fill_exprs["is_dated"] = f"{shipment_date_sql} IS NOT NULL"
    return records.withColumns({name: F.expr(sql) for name, sql in fill_exprs.items()})


def clean_shipments(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate to the latest version of each shipment and fill missing values."""
    return fill_missing(get_latest_shipments(raw), as_of)


def place_columns() -> dict[str, Column]:
    """Return city, state and country columns parsed from the origin and destination addresses."""
    return {
        f"{endpoint}_{part}": address_part(f"{endpoint}_address", index)
        for endpoint in ("origin", "destination")
        for index, part in enumerate(("city", "state", "country"))
    }


def delivery_columns() -> dict[str, Column]:
    """Return signed transit time and delay, and an on-time flag (0 for undelivered shipments)."""
    delay = hours_between("promised_delivery_date", "delivery_date")
    return {
        "transit_time_hours": hours_between("shipment_date", "delivery_date"),
        "delivery_delay_hours": delay,
        "is_on_time": indicator(delay <= 0),
    }


def service_columns() -> dict[str, Column]:
    """Return a 0/1 flag per service in ``service_level``; 'Priority Express' sets two flags."""
    service = F.col("service_level")
    return {
        f"is_{name.lower()}": indicator(service.contains(name))
        for name in SERVICE_LEVELS
    }


def calendar_columns() -> dict[str, Column]:
    """Return the UTC calendar fields of the shipment date. Day of week starts at 1 for Sunday."""
    day = utc_day("shipment_date")
    return {
        "shipment_year": F.year(day),
        "shipment_month": F.month(day),
        "shipment_day": F.dayofmonth(day),
        "shipment_day_of_week": F.dayofweek(day),
        "shipment_hour": utc_hour("shipment_date"),
    }


def distance_columns() -> dict[str, Column]:
    """Return the distance bin column. Null distances map to ``FARTHEST_BIN``."""
    miles = F.col("distance_miles")
    bins = ((miles < upper_bound, name) for name, upper_bound in DISTANCE_BINS.items())
    return {"distance_bin": first_match(bins, FARTHEST_BIN)}


def load_columns() -> dict[str, Column]:
    """Return load volume and vehicle capacity utilization columns. Ratios are not clamped."""
    volume = F.expr("length * width * height") / CUBIC_INCHES_PER_FOOT
    return {
        "volume_cubic_feet": volume,
        "weight_utilization": F.try_divide("weight", "vehicle_max_weight"),
        "volume_utilization": F.try_divide(volume, "vehicle_max_volume"),
    }


@cache
def derived_columns() -> dict[str, Column]:
    """Return all row-level derived columns, built once and reused. Spark prunes unused ones."""
    return (
        place_columns()
        | delivery_columns()
        | service_columns()
        | calendar_columns()
        | distance_columns()
        | load_columns()
    )


def with_lane_statistics(shipments: DataFrame) -> DataFrame:
    """Add the shipment count, mean weight and mean transit time of each shipment's city lane."""
    lane_stats = shipments.groupBy(*CITY_LANE_KEYS).agg(
        F.count("*").alias("total_shipments_route"),
        F.avg("weight").alias("avg_weight_route"),
        F.avg("transit_time_hours").alias("avg_transit_time_route"),
    )
    return join_group_aggregates(shipments, lane_stats, CITY_LANE_KEYS)


def prepare_shipments(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Clean raw shipments, then add derived columns and lane statistics."""
    return with_lane_statistics(
        clean_shipments(raw, as_of).withColumns(derived_columns())
    )


def write_prepared(prepared: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/prepared_shipments`` with one file per task and read it back."""
    path = f"{output_dir}/{PREPARED_TABLE}"
    prepared.write.parquet(path, mode="overwrite")
    return prepared.sparkSession.read.schema(prepared.schema).parquet(path)


def read_prepared(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the prepared table that a previous run wrote to ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/{PREPARED_TABLE}")
