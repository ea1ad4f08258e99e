"""Hub placement and estimated savings from routing shipments through hubs.

A hubs DataFrame has the columns ``hub_id``, ``lat`` and ``lon``.
"""

from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from freightlens.finance.cost import STANDARD_RATES
from freightlens.functions.geo import Point, great_circle_miles, haversine
from freightlens.ml.clustering import cluster
from freightlens.operators.ranking import top_n_rows
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

DEFAULT_HUB_COUNT = 5
MIN_SAVINGS_DOLLARS = 100_000

# Number of hubs compared per pass over the shipments, inlined as literals in generated code.
HUBS_PER_PASS = 64


def get_existing_hubs(facilities: DataFrame) -> DataFrame:
    """Return the existing hub facilities that have known coordinates."""
    is_hub = (F.col("facility_type") == "hub") & Point.named("facility").is_known()
    return facilities.filter(is_hub).selectExpr(
        "facility_id AS hub_id", "facility_lat AS lat", "facility_lon AS lon"
    )


def place_hubs(
    facilities: DataFrame, num_hubs: int = DEFAULT_HUB_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Cluster geolocated facilities on lat/lon degrees and return the hubs and hub assignments."""
    geolocated = facilities.filter(Point.named("facility").is_known())
    clustering = cluster(geolocated, ["facility_lat", "facility_lon"], num_hubs)
    centroids = clustering.centres
    hub_data = {
        "hub_id": range(len(centroids)),
        "lat": [lat for lat, _ in centroids],
        "lon": [lon for _, lon in centroids],
    }
    schema = "hub_id int, lat double, lon double"
    hubs = facilities.sparkSession.createDataFrame(pa.table(hub_data), schema)
    return hubs, clustering.assign(geolocated, "hub_id")


def with_nearest_hub(shipments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add the ID, coordinates and great-circle distance of the hub nearest to each origin.

    Ties go to the lower ID. All four columns are null if the origin is unknown or there are no
    hubs. Each row tracks a running minimum, which avoids a shuffle or cross join. Networks with
    more than ``HUBS_PER_PASS`` hubs require multiple passes.
    """
    origin = Point.named("origin")
    id_type = hubs.schema["hub_id"].dataType.simpleString()
    hub_type = (
        f"struct<haversine double, hub_id {id_type}, hub_lat double, hub_lon double>"
    )

    def build_candidate(hub: Row) -> Column:
        location = Point(F.lit(hub.lat), F.lit(hub.lon))
        return F.struct(haversine(origin, location), F.lit(hub.hub_id), *location).cast(
            hub_type
        )

    df = shipments.withColumn("nearest", F.lit(None).cast(hub_type))
    for batch_index, hub_batch in enumerate(
        batched(hubs.toLocalIterator(), HUBS_PER_PASS)
    ):
        if batch_index:
            df = materialize(df)
        df = df.withColumn(
            "nearest", F.least("nearest", *map(build_candidate, hub_batch))
        )
    nearest_hub = F.when(F.isnotnull("nearest.haversine"), F.col("nearest"))
    return (
        df.withColumn("nearest", nearest_hub)
        .select(
            *shipments.columns, "nearest.hub_id", "nearest.hub_lat", "nearest.hub_lon"
        )
        .withColumn("distance_to_hub", great_circle_miles(origin, Point.named("hub")))
    )


def compute_hub_savings(shipments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute miles and dollars saved per shipment via its nearest hub (often negative)."""
    origin = Point.named("origin")
    destination = Point.named("destination")
    trips = shipments.select("shipment_id", "distance_miles", *origin, *destination)
    distance_from_hub = great_circle_miles(Point.named("hub"), destination)
    distance_via_hub = (F.col("distance_to_hub") + distance_from_hub).alias(
        "hub_distance"
    )
    return (
        with_nearest_hub(trips, hubs)
        .select(
            "shipment_id",
            "hub_id",
            "distance_to_hub",
            distance_via_hub,
            "distance_miles",
        )
        .withColumn("distance_savings", F.col("distance_miles") - F.col("hub_distance"))
        .withColumn("cost_savings", F.col("distance_savings") * STANDARD_RATES.per_mile)
        .drop("distance_miles")
    )


def recommend_hubs(
    hubs: DataFrame, savings: DataFrame, min_savings: float = MIN_SAVINGS_DOLLARS
) -> DataFrame:
    """Return all hubs with total savings, flagging those that reach ``min_savings`` dollars."""
    totals = savings.groupBy("hub_id").agg(
        F.count("*").alias("shipments_affected"),
        F.sum("distance_savings").alias("total_distance_savings"),
        F.sum("cost_savings").alias("total_cost_savings"),
    )
    return (
        hubs.join(materialize(totals), "hub_id", "left")
        .fillna(0, totals.drop("hub_id").columns)
        .withColumn("recommended", F.col("total_cost_savings") >= min_savings)
    )


def aggregate_region_flows(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment count, mean distance and total weight by region lane."""
    return shipments.groupBy(*REGION_LANE_KEYS).agg(*flow_aggregates())


def flow_aggregates() -> list[Column]:
    """Return aggregate expressions for shipment count, mean distance and total weight."""
    return [
        F.count("*").alias("shipment_count"),
        F.avg("distance_miles").alias("avg_distance"),
        F.sum("weight").alias("total_weight"),
    ]


def build_network_report(
    facilities: DataFrame, shipments: DataFrame, num_hubs: int = DEFAULT_HUB_COUNT
) -> Report:
    """Build a report of proposed hubs with savings, hub assignments and busiest region flows."""
    hubs, assignments = place_hubs(facilities, num_hubs)
    endpoint_columns = (
        *Point.named("origin"),
        *Point.named("destination"),
        *REGION_LANE_KEYS,
    )
    shipments = materialize(
        shipments.select("shipment_id", "distance_miles", "weight", *endpoint_columns)
    )
    facility_counts = assignments.groupBy("hub_id").agg(
        F.count("*").alias("facility_count")
    )
    return {
        "hubs": recommend_hubs(
            hubs.join(facility_counts, "hub_id"), compute_hub_savings(shipments, hubs)
        ),
        "facility_hubs": assignments,
        "busiest_flows": top_n_rows(
            aggregate_region_flows(shipments), "shipment_count", REGION_LANE_KEYS
        ),
    }
