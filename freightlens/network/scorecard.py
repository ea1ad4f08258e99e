"""Performance scorecard for each region lane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.network.emissions import emission_aggregates, with_emissions
from freightlens.network.hubs import flow_aggregates
from freightlens.shipments.prepare import REGION_LANE_KEYS


def build_lane_scorecard(
    shipments: DataFrame, incidents: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Aggregate flows, revenue, on-time rate, emissions, incidents and ratings by region lane.

    Incidents and feedback are pre-aggregated to one row per shipment. This prevents join fan-out
    from double-counting shipments, and the joins reuse the partitioning from shipment cleaning.
    """
    incident_counts = incidents.groupBy("shipment_id").agg(
        F.count("*").alias("incidents")
    )
    feedback_totals = feedback.groupBy("shipment_id").agg(
        F.count("*").alias("answers"),
        F.count("rating").alias("ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    return (
        with_emissions(shipments)
        .join(incident_counts, "shipment_id", "left")
        .join(feedback_totals, "shipment_id", "left")
        .groupBy(*REGION_LANE_KEYS)
        .agg(
            *flow_aggregates(),
            F.sum("revenue").alias("total_revenue"),
            F.avg("is_on_time").alias("on_time_rate"),
            *emission_aggregates(),
            F.zeroifnull(F.sum("incidents")).alias("incident_count"),
            F.zeroifnull(F.sum("answers")).alias("feedback_count"),
            F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        )
    )
