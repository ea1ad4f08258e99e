"""Delivery zone clustering, stop sequencing and vehicle allocation.

Zones are defined by any column that groups stops: an existing region or city, or a cluster ID.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.geo import (
    Point,
    great_circle_miles,
    mean_coordinate,
    sweep_angle,
)
from freightlens.functions.rules import first_match, lookup
from freightlens.ml.clustering import cluster
from freightlens.operators.joins import join_skewed, join_group_aggregates
from freightlens.operators.ordered import with_row_index, with_lag
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

POSITION_COLUMNS = ("destination_lat", "destination_lon")
SWEEP_ORDER = ("angle_from_centroid", "shipment_id")
BOOKING_ORDER = ("shipment_id",)

DEFAULT_ZONE_COUNT = 10


class Vehicle(NamedTuple):
    """Weight, volume and daily delivery capacity of a vehicle type."""

    pounds: float
    cubic_feet: float
    shipments_per_day: int


# Vehicle types from smallest to largest, and the percentage of capacity available for planning.
VEHICLE_TYPES = {
    "Small Van": Vehicle(2_000, 500, 50),
    "Medium Truck": Vehicle(10_000, 2_000, 30),
    "Large Truck": Vehicle(25_000, 5_000, 20),
    "Trailer": Vehicle(50_000, 10_000, 10),
}
PLANNED_LOAD_PERCENT = 70


def get_delivery_stops(shipments: DataFrame, *columns: str) -> DataFrame:
    """Materialize the ID, coordinates and ``columns`` of geolocated delivery stops for reuse."""
    geolocated = shipments.filter(Point.named("destination").is_known())
    return materialize(geolocated.select("shipment_id", *POSITION_COLUMNS, *columns))


def with_sweep_angle(stops: DataFrame, zone_column: str) -> DataFrame:
    """Add ``angle_from_centroid``, each stop's angle around the centroid of its zone."""
    stop = Point.named("destination")
    centroids = stops.groupBy(zone_column).agg(
        mean_coordinate(stop.lat).alias("centroid_lat"),
        mean_coordinate(stop.lon).alias("centroid_lon"),
    )
    angle = sweep_angle(Point.named("centroid"), stop).alias("angle_from_centroid")
    return join_group_aggregates(stops, centroids, [zone_column]).select(
        *stops.columns, angle
    )


def compute_sweep_sequence(stops: DataFrame, zone_column: str) -> DataFrame:
    """Assign zero-based sequence numbers to each zone's stops, anticlockwise about its centroid."""
    return with_row_index(
        with_sweep_angle(stops, zone_column), [zone_column], SWEEP_ORDER, "sequence_num"
    )


def route_efficiency(stops: DataFrame, zone_column: str) -> DataFrame:
    """Compare each zone's route mileage in sweep order with the booking-order baseline."""

    def compute_route_miles(
        df: DataFrame, order_by: tuple[str, ...], output_column: str
    ) -> DataFrame:
        legs = with_lag(
            df,
            [zone_column],
            order_by,
            dict(zip(("from_lat", "from_lon"), POSITION_COLUMNS)),
        )
        miles = great_circle_miles(Point.named("from"), Point.named("destination"))
        return legs.groupBy(zone_column).agg(
            F.count("*").alias("stop_count"),
            F.zeroifnull(F.sum(miles)).alias(output_column),
        )

    sweep_miles = compute_route_miles(
        with_sweep_angle(stops, zone_column), SWEEP_ORDER, "sweep_miles"
    )
    baseline_miles = compute_route_miles(stops, BOOKING_ORDER, "baseline_miles").drop(
        "stop_count"
    )
    return join_skewed(
        sweep_miles, baseline_miles, [zone_column], nulls_match=True
    ).withColumn(
        "distance_reduction", 1 - F.try_divide("sweep_miles", "baseline_miles")
    )


def summarize_zones(zones: DataFrame, stop_count_column: str) -> DataFrame:
    """Return the zone count and average stops per zone, given one row per zone."""
    return zones.agg(
        F.count("*").alias("zone_count"),
        F.avg(stop_count_column).alias("avg_stops_per_zone"),
    )


def vehicle_allocation(shipments: DataFrame, zone_column: str) -> DataFrame:
    """Select the smallest vehicle that fits each zone's average shipment and size the fleet.

    Falls back to the largest vehicle. The fleet size is rounded half to even and is at least 1.
    """
    weight = F.col("avg_weight")
    volume = F.col("avg_volume")
    capacity_rules = (
        (
            (weight <= vehicle.pounds * PLANNED_LOAD_PERCENT / 100)
            & (volume <= vehicle.cubic_feet * PLANNED_LOAD_PERCENT / 100),
            name,
        )
        for name, vehicle in VEHICLE_TYPES.items()
    )
    daily_capacity = {
        name: vehicle.shipments_per_day for name, vehicle in VEHICLE_TYPES.items()
    }
    fleet_size = F.col("shipment_count") / lookup(
        F.col("recommended_vehicle"), daily_capacity
    )
    return (
        shipments.groupBy(zone_column)
        .agg(
            F.count("*").alias("shipment_count"),
            F.avg("weight").alias("avg_weight"),
            F.avg("volume_cubic_feet").alias("avg_volume"),
        )
        .withColumn(
            "recommended_vehicle", first_match(capacity_rules, list(VEHICLE_TYPES)[-1])
        )
        .withColumn(
            "vehicles_needed", F.greatest(F.bround(fleet_size).cast("long"), F.lit(1))
        )
    )


def build_efficiency_report(shipments: DataFrame, zone_column: str) -> Report:
    """Build a report of sweep-order savings per existing zone, with zone count and average size."""
    zones = materialize(
        route_efficiency(get_delivery_stops(shipments, zone_column), zone_column)
    )
    return {"zones": zones, "summary": summarize_zones(zones, "stop_count")}


def build_route_report(
    shipments: DataFrame, num_zones: int = DEFAULT_ZONE_COUNT
) -> Report:
    """Cluster stops into zones (k-means on lat/lon degrees), sequence them and size the fleets."""
    stops = get_delivery_stops(shipments, "weight", "volume_cubic_feet")
    clustering = cluster(stops, POSITION_COLUMNS, num_zones)
    clustered_stops = clustering.assign(stops, "cluster_id")
    centroid = F.get(
        F.lit(clustering.centres).cast("array<array<double>>"), "cluster_id"
    )
    allocation = materialize(vehicle_allocation(clustered_stops, "cluster_id"))
    return {
        "stops": compute_sweep_sequence(clustered_stops, "cluster_id").select(
            "shipment_id",
            *POSITION_COLUMNS,
            "cluster_id",
            centroid[0].alias("centre_lat"),
            centroid[1].alias("centre_lon"),
            "sequence_num",
        ),
        "vehicle_allocation": allocation,
        "summary": summarize_zones(allocation, "shipment_count").withColumn(
            "silhouette", F.lit(clustering.silhouette(stops)).cast("double")
        ),
    }
